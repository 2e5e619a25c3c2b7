-- The current snapshot row's total, 0 unless it is a finite decimal number.
CASE WHEN regexp_full_match(total_charges, '[ \t\n\v\f\r]*' || {{decimal_pattern}} || '[ \t\n\v\f\r]*')
          AND isfinite(try_cast(total_charges AS DOUBLE))
     THEN try_cast(total_charges AS DOUBLE) ELSE 0 END
