SELECT * FROM repeated_codes
