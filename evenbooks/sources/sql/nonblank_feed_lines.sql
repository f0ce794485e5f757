-- The delivered lines that hold anything, each also without its line ending.
SELECT *, regexp_replace(line_text, '\r$', '') AS line
FROM feed_lines
WHERE NOT regexp_full_match(line_text, '[ \t]*\r?')
