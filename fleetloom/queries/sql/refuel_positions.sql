SELECT line_id, f.vin, fill_time, moment AS reading_time, lat, long
FROM fuel_values f LEFT JOIN vehicle_positions p
  ON p.vin = f.vin AND moment BETWEEN fill_time - INTERVAL 1800 SECOND AND fill_time + INTERVAL 1800 SECOND
WHERE f.vin IS NOT NULL AND fill_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY abs(epoch_us(moment) - epoch_us(fill_time)), moment) = 1
