-- needs: grain_weeks
WITH day_invoices AS (
    SELECT $series, purchase_dt, invoiceid, sum(amount) AS spend FROM grain_lines GROUP BY ALL
), days AS (
    SELECT $series, purchase_dt, count(*) AS freq, sum(spend) AS spend FROM day_invoices GROUP BY ALL
), aged AS (
    SELECT $series, snapshot_dt, snapshot_dt - purchase_dt AS age, freq, spend
    FROM grain_weeks JOIN days USING ($series)
), bands AS (
    SELECT $series, snapshot_dt,
           sum(if(age BETWEEN 0 AND 29, freq, 0))::BIGINT AS freq_0_30_g,
           sum(if(age BETWEEN 30 AND 89, freq, 0))::BIGINT AS freq_31_90_g,
           sum(if(age BETWEEN 90 AND 179, freq, 0))::BIGINT AS freq_91_180_g,
           sum(if(age BETWEEN 180 AND 364, freq, 0))::BIGINT AS freq_181_365_g,
           sum(if(age BETWEEN 0 AND 29, spend, 0))::DOUBLE AS spend_0_30_g,
           sum(if(age BETWEEN 30 AND 89, spend, 0))::DOUBLE AS spend_31_90_g,
           sum(if(age BETWEEN 90 AND 179, spend, 0))::DOUBLE AS spend_91_180_g,
           sum(if(age BETWEEN 180 AND 364, spend, 0))::DOUBLE AS spend_181_365_g
    FROM aged
    GROUP BY ALL
)
SELECT *, (freq_0_30_g + 1) / (freq_31_90_g + 1) AS freq_ratio_recent_vs_prior_g,
       (freq_31_90_g + 1) / (freq_91_180_g + 1) AS freq_ratio_mid_vs_older_g,
       (spend_0_30_g + 1) / (spend_31_90_g + 1) AS spend_ratio_recent_vs_prior_g,
       freq_0_30_g / nullif(freq_0_30_g + freq_31_90_g, 0) AS freq_share_0_30_in_90_g
FROM bands
