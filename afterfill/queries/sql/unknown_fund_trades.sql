SELECT trade_date, emsx_sequence, leg_no, fund, ticker, basket, filled, price, notes
FROM allocated_trades ANTI JOIN fund_accounts USING (fund)
WHERE filled > 0
