SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM sliced_people
