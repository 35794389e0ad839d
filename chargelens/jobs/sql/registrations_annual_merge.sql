-- uses: registrations_csv_load
SELECT *, if(EXISTS (
    FROM ev_registrations stored
    WHERE stored.state_name IS NOT DISTINCT FROM incoming.state_name
      AND stored.registration_year IS NOT DISTINCT FROM incoming.registration_year
), 'restated', 'added') AS action
FROM registrations_csv_load incoming
UNION ALL
SELECT *, 'kept'
FROM ev_registrations stored
ANTI JOIN registrations_csv_load incoming
  ON stored.state_name IS NOT DISTINCT FROM incoming.state_name
 AND stored.registration_year IS NOT DISTINCT FROM incoming.registration_year
