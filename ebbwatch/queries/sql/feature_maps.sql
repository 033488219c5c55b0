-- needs: category_panel, eligibility_gates
-- Each panel row's numeric and categorical features by name.
WITH numbers AS (
    SELECT $series, snapshot_dt, customergroupname_current, mgrl1,
           struct_pack(*COLUMNS(* EXCLUDE (
               $series, snapshot_dt, customergroupname_current, mgrl1, spend_365, spend_365_all
           ))) AS packed
    FROM category_panel
)
SELECT $series, snapshot_dt, score_eligible, packed::MAP(VARCHAR, DOUBLE) AS numbers,
       MAP {'customergroupname_current': customergroupname_current, 'mgrl1': mgrl1} AS texts
FROM numbers JOIN eligibility_gates USING ($series, snapshot_dt)
