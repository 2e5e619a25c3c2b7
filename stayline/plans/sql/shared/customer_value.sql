-- A year of the current row's bills, 0 if the bill is not known.
CASE WHEN isfinite(monthly_charges) THEN 12 * monthly_charges ELSE 0 END
