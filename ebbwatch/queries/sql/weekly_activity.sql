-- needs: grain_weeks
SELECT * EXCLUDE (first_purchase_dt) REPLACE (amount::DOUBLE AS amount) FROM grain_weeks WHERE category <> ''
