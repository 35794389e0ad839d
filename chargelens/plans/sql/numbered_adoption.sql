-- uses: stg_registrations
WITH totalled AS (SELECT *, bev_count + phev_count AS total_ev_count FROM stg_registrations)
SELECT *,
       if(total_ev_count > 0, bev_count / total_ev_count, NULL) AS bev_share,
       if(total_ev_count > 0, phev_count / total_ev_count, NULL) AS phev_share,
       lag(total_ev_count) OVER in_order AS prior_year_total,
       if(prior_year_total > 0, (total_ev_count - prior_year_total) * 100 / prior_year_total, NULL)
           AS yoy_growth_pct,
       row_number() OVER in_order AS place
FROM totalled
WINDOW in_order AS (
    PARTITION BY state_fips
    ORDER BY registration_year NULLS FIRST, bev_count NULLS FIRST, phev_count NULLS FIRST
)
