SELECT * FROM trials_d
