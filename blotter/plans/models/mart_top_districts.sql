SELECT * FROM {ranked_districts} WHERE rank <= 10
