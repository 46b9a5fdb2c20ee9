SELECT * FROM published_fact
