-- uses: base_loads
SELECT device_id, ts, active_power / base AS relative_load,
       greatest(200, least(250, 230 - 3.5 * (relative_load - 1))) AS expected_voltage,
       0.80 + 0.14 * greatest(0, least(1.6, relative_load)) / 1.6 AS expected_power_factor,
       voltage - expected_voltage AS voltage_deviation,
       power_factor - expected_power_factor AS power_factor_deviation
FROM base_loads
