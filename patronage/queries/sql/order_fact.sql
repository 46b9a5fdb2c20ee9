SELECT * EXCLUDE (ingest_seq) FROM published_fact
