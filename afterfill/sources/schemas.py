"""Input table schemas. Explicit schemas avoid a schema inference pass and are required for streaming reads."""

_FILE_TABLE_SCHEMA = (
    "file_path string, modified_at timestamp_ntz, file_size bigint, file_bytes binary"
)

SCHEMAS = {
    "blotter_snapshots": """
        emsx_sequence bigint, snapshot_at timestamp_ntz, msg_sub_type string, emsx_status string,
        emsx_amount decimal(20,4), emsx_day_fill decimal(20,4), emsx_day_avg_price double, emsx_ts_ordnum bigint,
        emsx_date bigint, emsx_ticker string, emsx_sedol string, emsx_isin string, emsx_exchange string,
        emsx_side string, emsx_account string, emsx_port_name string, emsx_broker string, emsx_basket_name string,
        emsx_cfd_flag string, emsx_notes string, emsx_custom_note1 string, emsx_custom_note2 string,
        emsx_custom_note3 string, emsx_custom_note4 string""",
    "blotter_allocs": "alloc_id bigint, alloc_date date, emsx_notes string, alloc string",
    "manual_tickets": """
        ticket_id bigint, trade_date date, portfolio string, bb_code string, long_desc string, trade_action string,
        cfd string, quantity decimal(20,4), price double, broker string, prime_broker string, settle_text string,
        short_notes string, ticket_type string, request_ip string, entered_at timestamp_ntz""",
    "cash_tickets": """
        cash_id bigint, fund string, bb_code string, prime string, event_name string, on_swap string,
        currency string, curr_underlying string, trade_date date, date_trade_entry date, date_settle date,
        cash_local decimal(20,4), accrued_fin decimal(20,4)""",
    "book_holdings": """
        lot_id bigint, fund string, holding_date date, bb_code string, sec_name string, prime string,
        on_swap string, curr_underlying string, quantity_adj decimal(20,4), price_local_adj double,
        fx_rate_adj double, price_local_now double, fx_rate_now double""",
    "fund_accounts": "fund string, broker string, account string, account_role string, swap_ff boolean",
    "mail_messages": "message_id bigint, received_at timestamp_ntz, subject string, body string, raw_message binary",
    "report_files": _FILE_TABLE_SCHEMA,
    "accrual_packs": _FILE_TABLE_SCHEMA,
    "broker_inbox": _FILE_TABLE_SCHEMA,
    "inbox_rules": """
        rule_id bigint, broker string, kind string, includes array<string>, excludes array<string>,
        header_line bigint, data_line bigint, fields array<string>""",
    "security_master": """
        master_id bigint, change_date date, sedol string, bb_code string, isin string, fs_id_r string,
        sec_name string, country_exchange string, currency string, sedol_hist_0 string,
        sedol_long string, bb_code_long string, sedol_short string, bb_code_short string,
        sedol_long_alt string, bb_code_long_alt string, sedol_short_alt string, bb_code_short_alt string""",
    "traded_lines": """
        line_id bigint, line_kind string, bb_code_traded string, sedol_traded string, isin string, ric string,
        sec_name string, z_sedol string, z_bb_code string, currency string, lot_size bigint,
        country_exchange string, multiplier double""",
    "futures_history": """
        history_id bigint, map_date date, ticker string, bb_fut_prefix string, future_suffix string,
        multiplier double, future_suffix_next string, multiplier_next double""",
    "ref_data": """
        ref_id bigint, ref_kind string, ref_date date, broker string, account string, market string,
        currency string, fx double, product string, commission double, fees_buy double, fees_sell double,
        match_text string, bb_code string, sedol string, date_settle date, title string, keywords string,
        dest string""",
}
