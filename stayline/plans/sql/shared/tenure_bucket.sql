-- The current row's tenure bucket.
CASE WHEN tenure IS NULL OR tenure < 0 OR tenure > 72 THEN 'nan'
     WHEN tenure <= 6 THEN '0-6m' WHEN tenure <= 12 THEN '7-12m' WHEN tenure <= 24 THEN '13-24m'
     WHEN tenure <= 48 THEN '25-48m' ELSE '49-72m' END
