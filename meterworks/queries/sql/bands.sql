-- The plausible range of each measure.
SELECT measure, low::DOUBLE AS low, high::DOUBLE AS high
FROM (VALUES ('voltage', 180, 270), ('current_a', 0, 40), ('power_factor', 0.3, 1),
             ('frequency', 47, 53), ('active_power', 0, 10000), ('energy', 0, 10)
     ) AS band(measure, low, high)
