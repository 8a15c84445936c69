SELECT device_id, ts,
       coalesce((active_power - avg(active_power) OVER ())
                / nullif(stddev_pop(active_power) OVER (), 0), 0) AS z_active_power,
       coalesce((current_a - avg(current_a) OVER ())
                / nullif(stddev_pop(current_a) OVER (), 0), 0) AS z_current_a,
       coalesce((voltage - avg(voltage) OVER ())
                / nullif(stddev_pop(voltage) OVER (), 0), 0) AS z_voltage,
       coalesce((power_factor - avg(power_factor) OVER ())
                / nullif(stddev_pop(power_factor) OVER (), 0), 0) AS z_power_factor
FROM meter_history
