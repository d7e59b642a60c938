SELECT opcode,
       count(*) AS invalid_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, opcode NULLS FIRST) AS INTEGER) AS line_no
FROM invalid_data
GROUP BY opcode
