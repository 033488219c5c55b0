SELECT * FROM dimwarehouselocation
QUALIFY row_number() OVER (PARTITION BY warehouselocationkey ORDER BY rowseq) = 1
