SELECT vin, moment, speed, lat, long, driver_id,
       CASE WHEN regexp_full_match(upper(trim(driver_id, ' ')), 'DRV_[0-9]+')
           THEN upper(trim(driver_id, ' ')) END AS known_driver
FROM checked_rows WHERE origin = 'landed' AND regexp_full_match(vin, '[A-Z0-9]{8}') AND moment IS NOT NULL
