-- uses: mart_state_ev_overview, mart_stations_by_region, mart_ev_growth_trends, mart_top_cities
WITH counted(model, kind, counts) AS (
    SELECT 'mart_state_ev_overview', 'not_null', [
        state_fips, state_abbr, state_name, census_region,
        total_stations, stations_open, stations_with_dcfast, total_ports]
    FROM (SELECT count() - count(COLUMNS(*)) FROM mart_state_ev_overview)
    UNION ALL
    SELECT 'mart_state_ev_overview', 'unique', [*COLUMNS(*)]
    FROM (
        SELECT ifnull(len([n FOR n IN map_values(histogram(COLUMNS('^state_'))) IF n > 1]), 0)
        FROM mart_state_ev_overview)
    UNION ALL
    SELECT 'mart_state_ev_overview', 'relationship', [count()]
    FROM mart_state_ev_overview ANTI JOIN dim_states USING (state_fips)
    UNION ALL
    SELECT 'mart_state_ev_overview', 'accepted_values', [count()]
    FROM mart_state_ev_overview
    WHERE census_region NOT IN ('Northeast', 'Midwest', 'South', 'West', 'Territory')
    UNION ALL
    SELECT 'mart_state_ev_overview', 'expression', [
        count() FILTER (total_stations <= 0),
        count() FILTER (total_ports <>
            total_level1_ports + total_level2_ports + total_dcfast_ports),
        count() FILTER (bev_share NOT BETWEEN 0 AND 1),
        count() FILTER (stations_with_dcfast > total_stations),
        count() FILTER (dcfast_penetration_pct NOT BETWEEN 0 AND 100)]
    FROM mart_state_ev_overview

    UNION ALL
    SELECT 'mart_stations_by_region', 'not_null',
           [census_region, state_count, total_stations, stations_with_dcfast]
    FROM (SELECT count() - count(COLUMNS(*)) FROM mart_stations_by_region)
    UNION ALL
    SELECT 'mart_stations_by_region', 'unique', [count(census_region)]
    FROM (SELECT census_region FROM mart_stations_by_region GROUP BY ALL HAVING count() > 1)
    UNION ALL
    SELECT 'mart_stations_by_region', 'accepted_values', [count()]
    FROM mart_stations_by_region
    WHERE census_region NOT IN ('Northeast', 'Midwest', 'South', 'West', 'Territory')
    UNION ALL
    SELECT 'mart_stations_by_region', 'expression', [
        count() FILTER (state_count <= 0),
        count() FILTER (stations_with_dcfast > total_stations),
        count() FILTER (dcfast_penetration_pct NOT BETWEEN 0 AND 100)]
    FROM mart_stations_by_region

    UNION ALL
    SELECT 'mart_ev_growth_trends', 'not_null', [
        state_fips, state_abbr, state_name, "year",
        new_stations, new_total_ports, cumulative_stations, cumulative_total_ports]
    FROM (SELECT count() - count(COLUMNS(*)) FROM mart_ev_growth_trends)
    UNION ALL
    SELECT 'mart_ev_growth_trends', 'unique_combination', [count()]
    FROM (SELECT state_fips, "year" FROM mart_ev_growth_trends GROUP BY ALL HAVING count() > 1)
    UNION ALL
    SELECT 'mart_ev_growth_trends', 'relationship', [count()]
    FROM mart_ev_growth_trends ANTI JOIN dim_states USING (state_fips)
    UNION ALL
    SELECT 'mart_ev_growth_trends', 'expression', [
        count() FILTER (new_stations < 0),
        count() FILTER (cumulative_stations < new_stations),
        count() FILTER (new_total_ports <>
            new_level1_ports + new_level2_ports + new_dcfast_ports),
        count() FILTER (cumulative_total_ports <>
            cumulative_level1_ports + cumulative_level2_ports + cumulative_dcfast_ports)]
    FROM mart_ev_growth_trends

    UNION ALL
    SELECT 'mart_top_cities', 'not_null', [state_fips, city, total_stations, national_rank, state_rank]
    FROM (SELECT count() - count(COLUMNS(*)) FROM mart_top_cities)
    UNION ALL
    SELECT 'mart_top_cities', 'unique', [count(national_rank)]
    FROM (SELECT national_rank FROM mart_top_cities GROUP BY ALL HAVING count() > 1)
    UNION ALL
    SELECT 'mart_top_cities', 'unique_combination', [count()]
    FROM (SELECT state_fips, city FROM mart_top_cities GROUP BY ALL HAVING count() > 1)
    UNION ALL
    SELECT 'mart_top_cities', 'relationship', [count()]
    FROM mart_top_cities ANTI JOIN dim_states USING (state_fips)
    UNION ALL
    SELECT 'mart_top_cities', 'expression', [count()] FROM mart_top_cities WHERE total_stations <= 0
)
SELECT model, kind, len(counts) AS checks, len([n FOR n IN counts IF n > 0]) AS failed_checks,
       list_sum(counts)::BIGINT AS failures
FROM counted
