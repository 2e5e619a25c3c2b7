-- The typed fields of every well-formed export line.
SELECT * EXCLUDE (outcome) FROM {{parsed_export_lines}} WHERE outcome = 'loaded'
