-- uses: unnumbered_facts
SELECT * FROM unnumbered_facts
