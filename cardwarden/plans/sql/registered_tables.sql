SELECT unnest([
    'DWH_DIM_CARDS_HIST', 'DWH_DIM_ACCOUNTS_HIST', 'DWH_DIM_CLIENTS_HIST', 'DWH_DIM_TERMINALS_HIST',
    'DWH_FACT_TRANSACTIONS', 'DWH_FACT_PASSPORT_BLACKLIST', 'REP_FRAUD'
]) AS tbl_name
