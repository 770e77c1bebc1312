SELECT * FROM views
