-- Every listed ticker in sheet order, joined by single spaces.
SELECT string_agg(ticker, ' ' ORDER BY position) AS tickers, count(*) AS listed FROM ticker_list
