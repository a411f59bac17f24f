-- Whether each required column is present with a usable type.
WITH req(TABLE_NAME, COLUMN_NAME, KIND) AS (VALUES
  ('application_train', 'SK_ID_CURR', 'numeric'),
  ('application_train', 'TARGET', 'numeric'),
  ('application_train', 'DAYS_BIRTH', 'numeric'),
  ('application_train', 'DAYS_EMPLOYED', 'numeric'),
  ('application_train', 'AMT_CREDIT', 'numeric'),
  ('application_train', 'AMT_ANNUITY', 'numeric'),
  ('application_train', 'AMT_INCOME_TOTAL', 'numeric'),
  ('application_train', 'CNT_FAM_MEMBERS', 'numeric'),
  ('application_train', 'EXT_SOURCE_1', 'numeric'),
  ('application_train', 'EXT_SOURCE_2', 'numeric'),
  ('application_train', 'EXT_SOURCE_3', 'numeric'),
  ('application_test', 'SK_ID_CURR', 'numeric'),
  ('application_test', 'DAYS_BIRTH', 'numeric'),
  ('application_test', 'DAYS_EMPLOYED', 'numeric'),
  ('application_test', 'AMT_CREDIT', 'numeric'),
  ('application_test', 'AMT_ANNUITY', 'numeric'),
  ('application_test', 'AMT_INCOME_TOTAL', 'numeric'),
  ('application_test', 'CNT_FAM_MEMBERS', 'numeric'),
  ('application_test', 'EXT_SOURCE_1', 'numeric'),
  ('application_test', 'EXT_SOURCE_2', 'numeric'),
  ('application_test', 'EXT_SOURCE_3', 'numeric'),
  ('bureau', 'SK_ID_CURR', 'numeric'),
  ('bureau', 'CREDIT_ACTIVE', 'text'),
  ('bureau', 'DAYS_CREDIT', 'numeric'),
  ('bureau', 'AMT_CREDIT_SUM', 'numeric'),
  ('previous_application', 'SK_ID_CURR', 'numeric'),
  ('previous_application', 'NAME_CONTRACT_STATUS', 'text'),
  ('previous_application', 'AMT_APPLICATION', 'numeric'),
  ('previous_application', 'AMT_CREDIT', 'numeric'),
  ('installments_payments', 'SK_ID_CURR', 'numeric'),
  ('installments_payments', 'DAYS_ENTRY_PAYMENT', 'numeric'),
  ('installments_payments', 'DAYS_INSTALMENT', 'numeric'),
  ('installments_payments', 'AMT_PAYMENT', 'numeric'),
  ('installments_payments', 'AMT_INSTALMENT', 'numeric'),
  ('pos_cash_balance', 'SK_ID_CURR', 'numeric'),
  ('pos_cash_balance', 'SK_DPD', 'numeric'),
  ('credit_card_balance', 'SK_ID_CURR', 'numeric'),
  ('credit_card_balance', 'AMT_BALANCE', 'numeric'),
  ('credit_card_balance', 'AMT_CREDIT_LIMIT_ACTUAL', 'numeric')
)
SELECT r.TABLE_NAME, r.COLUMN_NAME, c.column_name IS NOT NULL AS PRESENT,
       CASE WHEN c.column_name IS NULL THEN false
            WHEN r.KIND = 'text' THEN c.data_type = 'VARCHAR'
            ELSE c.data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE')
                 OR c.data_type LIKE 'DECIMAL%' END AS TYPE_OK
FROM req r
LEFT JOIN information_schema.columns c ON c.table_name = r.TABLE_NAME AND c.column_name = r.COLUMN_NAME
