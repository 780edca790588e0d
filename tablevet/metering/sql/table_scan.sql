SELECT * FROM supply_accounts
