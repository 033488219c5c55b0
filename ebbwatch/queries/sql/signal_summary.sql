-- needs: ranked_reasons
WITH marked AS (
    SELECT *, direction = 'risk_up'
              AND row_number() OVER (PARTITION BY $series, direction ORDER BY reason_rank) <= 2 AS bold
    FROM ranked_reasons
), shown AS (
    SELECT * FROM marked QUALIFY row_number() OVER (PARTITION BY $series, bold ORDER BY reason_rank) <= 3
)
SELECT $series,
       coalesce(string_agg(reason_text, chr(10) ORDER BY reason_rank) FILTER (bold),
                'No strong risk-up SHAP driver in the leading features.') AS bold_signals,
       coalesce(string_agg(reason_text, chr(10) ORDER BY reason_rank) FILTER (NOT bold),
                'No additional SHAP context available.') AS grey_signals
FROM shown
GROUP BY ALL
