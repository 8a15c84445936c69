-- uses: filled_cells
SELECT row_id, measure, device_id, ts,
       x0 AS forward_value, x1 AS backward_value, filled AS linear_value
FROM filled_cells
WHERE x IS NULL
