SELECT *, nullif(trim(regexp_replace(lower(account_name), '[\pZ\t-\r\x85]+', ' ', 'g')), '') AS name_key
FROM crm_accounts
