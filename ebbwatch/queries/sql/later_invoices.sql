SELECT * FROM factsalesinvoice f WHERE NOT EXISTS (FROM invoice_changes c WHERE c.invoiceid = f.invoiceid)
UNION ALL BY NAME
SELECT COLUMNS(lambda name: name NOT IN ('rowseq', 'cancelled')) FROM invoice_changes WHERE cancelled IS NOT TRUE
