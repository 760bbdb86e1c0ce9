-- uses: scd2_terminals
SELECT * FROM scd2_terminals
