-- uses: meter_tariffs
SELECT device_id, tariff_per_kwh, total_energy_kwh,
       CASE WHEN tariff_per_kwh < 0 THEN 'negative_tariff' ELSE 'negative_energy' END AS refusal
FROM meter_tariffs
WHERE tariff_per_kwh < 0 OR total_energy_kwh < 0
