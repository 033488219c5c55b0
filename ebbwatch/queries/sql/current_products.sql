SELECT * FROM dimproduct QUALIFY row_number() OVER (PARTITION BY productkey ORDER BY rowseq) = 1
