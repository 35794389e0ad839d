-- uses: staging_checks, curated_checks, analytics_checks
SELECT model, sum(checks)::BIGINT AS checks, sum(failed_checks)::BIGINT AS failed_checks,
       sum(failures)::BIGINT AS failures, max(failures) = 0 AS passed
FROM (
    FROM curated_checks
    UNION ALL FROM analytics_checks
    UNION ALL SELECT model, kind, 1, sign(failures), failures FROM staging_checks
)
GROUP BY model
