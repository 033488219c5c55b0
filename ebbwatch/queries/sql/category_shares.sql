-- needs: trailing_momentum, recency_cycle, account_panel
SELECT *, max(spend_share_365) OVER (PARTITION BY $account, snapshot_dt) AS max_mgrl1_share_365_all
FROM (
    SELECT $series, snapshot_dt,
           if(spend_365_all > 0, spend_365 / spend_365_all, 0) AS spend_share_365,
           if(spend_3m_all > 0, spend_3m_g / spend_3m_all, 0) AS spend_share_3m,
           if(spend_prev3m_all > 0, spend_prev3m_g / spend_prev3m_all, 0) AS spend_share_prev3m,
           if(freq_365_all > 0, freq_365 / freq_365_all, 0) AS freq_share_365,
           spend_share_3m - spend_share_prev3m AS mix_shift_share_3m,
           recency_days - recency_days_all AS recency_delta
    FROM trailing_momentum
    JOIN recency_cycle USING ($series, snapshot_dt)
    JOIN account_panel USING ($account, snapshot_dt)
)
