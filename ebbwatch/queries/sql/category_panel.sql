-- needs: category_shares, price_and_lead_trends, age_bands
SELECT $series, snapshot_dt, recency_days, ratio_recency_to_cycle, log_ratio, median_cycle_days,
       n_gaps_running, active_months_12_g, order_to_invoice_days_3m_g, net_price_per_unit_3m_g,
       net_price_per_unit_ratio_3m_g, freq_0_30_g, freq_181_365_g, spend_0_30_g, spend_181_365_g,
       freq_ratio_recent_vs_prior_g, freq_ratio_mid_vs_older_g, spend_ratio_recent_vs_prior_g,
       freq_share_0_30_in_90_g, spend_logratio_3m_g, spend_logratio_6m_g, freq_logratio_3m_g,
       freq_logratio_6m_g, recency_days_all, ratio_recency_to_cycle_all, median_cycle_days_all,
       n_gaps_running_all, active_months_12_all, creditmax_current, customergroupname_current,
       order_to_invoice_days_3m_all, net_price_per_unit_3m_all, net_price_per_unit_ratio_3m_all,
       tenure_days_all, distinct_mgrl1_365_all, avg_order_value_365_all, spend_volatility_6m_all,
       max_mgrl1_share_365_all, spend_logratio_3m_all, freq_logratio_3m_all, spend_share_365, spend_share_3m,
       mix_shift_share_3m, recency_delta, category AS mgrl1, snapshot_month_idx, spend_365, spend_365_all
FROM recency_cycle
JOIN trailing_momentum USING ($series, snapshot_dt)
JOIN price_and_lead_trends USING ($series, snapshot_dt)
JOIN age_bands USING ($series, snapshot_dt)
JOIN category_shares USING ($series, snapshot_dt)
JOIN account_panel USING ($account, snapshot_dt)
