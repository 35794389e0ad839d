-- uses: open_cells
SELECT here.*, sum(near.stations_with_dcfast)::BIGINT AS nearby_dcfast_stations
FROM open_cells here
JOIN open_cells near
  ON near.cell_row BETWEEN here.cell_row - 1 AND here.cell_row + 1
 AND near.cell_col BETWEEN here.cell_col - 1 AND here.cell_col + 1
GROUP BY ALL
