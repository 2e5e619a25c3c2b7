-- Calibrated and uncalibrated probability of every uploaded record.
SELECT record_id, probability, uncalibrated FROM {{scored_records}}
