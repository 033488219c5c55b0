-- needs: certified_load
-- Every line twice: for its series, and for its whole account, which has an empty category here.
SELECT customer, business_unit, unnest([category, '']) AS category, zipcode, purchase_dt, invoiceid,
       amount, quantity, date_trunc('week', purchase_dt + 6)::DATE AS visible_dt,
       CASE WHEN salesorder_dt <= purchase_dt THEN
           len([day FOR day IN range(salesorder_dt, purchase_dt, INTERVAL 1 DAY) IF isodow(day) <= 5])
       END AS lead_days
FROM certified_load
