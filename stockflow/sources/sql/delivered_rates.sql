-- uses: kept_lines
SELECT v['from_currency'] AS from_currency, v['exchange_rate']::DOUBLE AS exchange_rate,
    is_first, is_newest
FROM kept_lines WHERE file_name = 'zfi.csv'
