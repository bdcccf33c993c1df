-- uses: unnumbered_facts
SELECT row_number() OVER (ORDER BY source, row_no) AS fact_id, * EXCLUDE (source, row_no) FROM unnumbered_facts
