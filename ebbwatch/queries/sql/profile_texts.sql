-- needs: account_descriptors, peak_months, top_categories
SELECT $account,
       format('{} customer for {} years. Credit limit: {}. Peak buying months: {}. Top categories: {}.',
              customergroupname_current,
              printf('%.1f', tenure_days_all::DOUBLE / 365.25),
              coalesce('$' || format('{:,}', round_even(creditmax_current, 0)::BIGINT), 'unavailable'),
              coalesce(nullif(concat_ws(', ', recent_peak_1, recent_peak_2, recent_peak_3), ''),
                       'No recent peak-month history'),
              coalesce(top_3_categories, 'unavailable')) AS who_they_are
FROM account_descriptors
LEFT JOIN peak_months USING (customer, zipcode)
LEFT JOIN top_categories USING (customer, zipcode)
WHERE snapshot_dt = DATE '2026-09-21'
