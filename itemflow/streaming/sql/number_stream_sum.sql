-- The sum after the last line of the number stream.
-- uses: number_lines_parse
SELECT sum(number)::BIGINT AS aggr_so_far FROM number_lines_parse
