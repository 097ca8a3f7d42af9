SELECT * FROM std
