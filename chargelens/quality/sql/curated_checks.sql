-- uses: fct_stations_by_state, fct_stations_by_city, fct_stations_by_state_year, fct_ev_adoption_by_state_year
WITH counted(model, kind, counts) AS (
    SELECT 'fct_stations_by_state', 'not_null', [*COLUMNS(lambda c: c NOT LIKE '%_opened')]
    FROM (SELECT count() - count(COLUMNS(*)) FROM fct_stations_by_state)
    UNION ALL
    SELECT 'fct_stations_by_state', 'unique', [*COLUMNS(*)]
    FROM (
        SELECT ifnull(len([n FOR n IN map_values(histogram(COLUMNS('^state_'))) IF n > 1]), 0)
        FROM fct_stations_by_state)
    UNION ALL
    SELECT 'fct_stations_by_state', 'relationship', [count()]
    FROM fct_stations_by_state ANTI JOIN dim_states USING (state_fips)
    UNION ALL
    SELECT 'fct_stations_by_state', 'expression', [
        count() FILTER (total_stations <= 0),
        count() FILTER (stations_with_dcfast > total_stations),
        count() FILTER (total_ports <>
            total_level1_ports + total_level2_ports + total_dcfast_ports),
        count() FILTER (stations_with_dcfast < 0),
        count() FILTER (total_level1_ports < 0),
        count() FILTER (total_level2_ports < 0),
        count() FILTER (total_dcfast_ports < 0)]
    FROM fct_stations_by_state

    UNION ALL
    SELECT 'fct_stations_by_city', 'not_null', [*COLUMNS(lambda c: c NOT SIMILAR TO 'total_.+_ports')]
    FROM (SELECT count() - count(COLUMNS(*)) FROM fct_stations_by_city)
    UNION ALL
    SELECT 'fct_stations_by_city', 'unique_combination', [count()]
    FROM (SELECT state_fips, city FROM fct_stations_by_city GROUP BY ALL HAVING count() > 1)
    UNION ALL
    SELECT 'fct_stations_by_city', 'relationship', [count()]
    FROM fct_stations_by_city ANTI JOIN dim_states USING (state_fips)
    UNION ALL
    SELECT 'fct_stations_by_city', 'expression', [
        count() FILTER (total_stations <= 0),
        count() FILTER (stations_with_dcfast > total_stations),
        count() FILTER (total_ports <>
            total_level1_ports + total_level2_ports + total_dcfast_ports)]
    FROM fct_stations_by_city

    UNION ALL
    SELECT 'fct_stations_by_state_year', 'not_null', [*COLUMNS(*)]
    FROM (SELECT count() - count(COLUMNS(*)) FROM fct_stations_by_state_year)
    UNION ALL
    SELECT 'fct_stations_by_state_year', 'unique_combination', [count()]
    FROM (
        SELECT state_fips, vintage_year FROM fct_stations_by_state_year
        GROUP BY ALL HAVING count() > 1)
    UNION ALL
    SELECT 'fct_stations_by_state_year', 'relationship', [count()]
    FROM fct_stations_by_state_year ANTI JOIN dim_states USING (state_fips)
    UNION ALL
    SELECT 'fct_stations_by_state_year', 'expression', [
        count() FILTER (new_stations < 0),
        count() FILTER (new_level1_ports < 0),
        count() FILTER (new_level2_ports < 0),
        count() FILTER (new_dcfast_ports < 0),
        count() FILTER (new_total_ports <>
            new_level1_ports + new_level2_ports + new_dcfast_ports),
        count() FILTER (cumulative_total_ports <>
            cumulative_level1_ports + cumulative_level2_ports + cumulative_dcfast_ports),
        count() FILTER (cumulative_stations < new_stations)]
    FROM fct_stations_by_state_year

    UNION ALL
    SELECT 'fct_ev_adoption_by_state_year', 'not_null', [*COLUMNS('^state_|_year$|_count$')]
    FROM (SELECT count() - count(COLUMNS(*)) FROM fct_ev_adoption_by_state_year)
    UNION ALL
    SELECT 'fct_ev_adoption_by_state_year', 'unique_combination', [count()]
    FROM (
        SELECT state_fips, registration_year FROM fct_ev_adoption_by_state_year
        GROUP BY ALL HAVING count() > 1)
    UNION ALL
    SELECT 'fct_ev_adoption_by_state_year', 'relationship', [count()]
    FROM fct_ev_adoption_by_state_year ANTI JOIN dim_states USING (state_fips)
    UNION ALL
    SELECT 'fct_ev_adoption_by_state_year', 'expression', [
        count() FILTER (bev_count < 0),
        count() FILTER (phev_count < 0),
        count() FILTER (total_ev_count - bev_count <> phev_count),
        count() FILTER (bev_share NOT BETWEEN 0 AND 1),
        count() FILTER (phev_share NOT BETWEEN 0 AND 1)]
    FROM fct_ev_adoption_by_state_year
)
SELECT model, kind, len(counts) AS checks, len([n FOR n IN counts IF n > 0]) AS failed_checks,
       list_sum(counts)::BIGINT AS failures
FROM counted
