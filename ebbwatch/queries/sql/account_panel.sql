-- needs: account_descriptors, grain_recency, grain_momentum, grain_trends, grain_bands
SELECT $account, snapshot_dt, recency_days AS recency_days_all,
       ratio_recency_to_cycle AS ratio_recency_to_cycle_all, log_ratio AS log_ratio_all,
       median_cycle_days AS median_cycle_days_all, n_gaps_running AS n_gaps_running_all,
       active_months_12_g AS active_months_12_all, freq_0_30_g AS freq_0_30_all,
       freq_181_365_g AS freq_181_365_all, spend_0_30_g AS spend_0_30_all, spend_181_365_g AS spend_181_365_all,
       freq_ratio_recent_vs_prior_g AS freq_ratio_recent_vs_prior_all,
       freq_ratio_mid_vs_older_g AS freq_ratio_mid_vs_older_all,
       spend_ratio_recent_vs_prior_g AS spend_ratio_recent_vs_prior_all,
       freq_share_0_30_in_90_g AS freq_share_0_30_in_90_all, creditmax_current, customergroupname_current,
       order_to_invoice_days_3m_g AS order_to_invoice_days_3m_all,
       net_price_per_unit_3m_g AS net_price_per_unit_3m_all,
       net_price_per_unit_ratio_3m_g AS net_price_per_unit_ratio_3m_all,
       tenure_days_all, distinct_mgrl1_365_all, avg_order_value_365_all, spend_volatility_6m_all,
       spend_logratio_3m_g AS spend_logratio_3m_all, spend_logratio_6m_g AS spend_logratio_6m_all,
       freq_logratio_3m_g AS freq_logratio_3m_all, freq_logratio_6m_g AS freq_logratio_6m_all,
       date_diff('month', DATE '2000-01-01', snapshot_dt)::INT AS snapshot_month_idx,
       spend_365 AS spend_365_all, spend_3m_g AS spend_3m_all, spend_prev3m_g AS spend_prev3m_all,
       freq_365 AS freq_365_all
FROM grain_recency
JOIN grain_momentum USING ($series, snapshot_dt)
JOIN grain_trends USING ($series, snapshot_dt)
JOIN grain_bands USING ($series, snapshot_dt)
JOIN account_descriptors USING ($account, snapshot_dt)
WHERE category = ''
