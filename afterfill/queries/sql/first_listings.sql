SELECT DISTINCT ON (bb_code_traded) * FROM traded_lines WHERE line_kind = 'listing' ORDER BY line_id
