SELECT * FROM admins
