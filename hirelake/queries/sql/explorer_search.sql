SELECT * FROM explorer_rows
WHERE regexp_matches(concat_ws(chr(10), posting_id, title, company, work_mode, main_area),
    'sistemas|dados.*(jr|júnior)', 'i')
