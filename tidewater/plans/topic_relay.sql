-- Every input message republished unchanged.
SELECT line_id, line AS value FROM text_lines
