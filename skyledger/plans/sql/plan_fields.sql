-- Field centres and sites of plan ledger-b2.
SELECT pk, field_id, racen, deccen, observatory FROM plan_f
