-- needs: certified_load
SELECT * FROM certified_load
