-- uses: unified_facts
SELECT * FROM unified_facts WHERE is_closed_won
