-- uses: stored_edits
SELECT DISTINCT ON (seq) * FROM stored_edits
