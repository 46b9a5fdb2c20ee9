SELECT * FROM linked_people
