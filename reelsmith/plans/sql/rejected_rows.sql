SELECT src_seq, title, reason FROM {{judged_rows}} WHERE reason IS NOT NULL
