SELECT * FROM req
