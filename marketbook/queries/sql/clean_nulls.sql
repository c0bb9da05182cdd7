SELECT nullif(COLUMNS(*), '') FROM markets_raw WHERE tokens != '' AND rewards != ''
