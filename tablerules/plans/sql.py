"""Reference SQL (DuckDB dialect) stating the result of the jobs whose output SQL can
express, over the stored tables registered as views under their own names.

Each statement is written independently of the Spark plan that computes the same
result (the audit totals, for instance, re-sum fragment A after every statement
instead of adding deltas), so the two check each other. Sequential admissions have
no statement here; their tests replay requests one by one instead.
"""

BILL_PER_STAY = """
SELECT b.booking_id, g.full_name, rt.type_name,
       CAST(rt.price_per_night + COALESCE(c.total, 0) AS DECIMAL(21,2)) AS total_cost
FROM booking b
JOIN guest g ON b.guest_id = g.guest_id
JOIN room r ON b.room_id = r.room_id
JOIN room_type rt ON r.room_type_id = rt.room_type_id
LEFT JOIN (SELECT booking_id, SUM(cost) AS total FROM charge GROUP BY booking_id) c
       ON c.booking_id = b.booking_id
"""

BALANCE_PER_STAY = f"""
WITH bill AS ({BILL_PER_STAY}),
paid AS (SELECT booking_id, SUM(amount) AS paid FROM payment GROUP BY booking_id)
SELECT bill.booking_id, bill.full_name, bill.total_cost,
       CAST(COALESCE(paid.paid, 0) AS DECIMAL(20,2)) AS paid,
       CAST(bill.total_cost - COALESCE(paid.paid, 0) AS DECIMAL(22,2)) AS balance
FROM bill LEFT JOIN paid ON paid.booking_id = bill.booking_id
"""

STAYS_AND_BALANCE_PER_GUEST = f"""
WITH balance AS ({BALANCE_PER_STAY})
SELECT g.guest_id, g.full_name, COUNT(*) AS stays,
       CAST(SUM(CASE WHEN b.check_out > b.check_in THEN b.check_out - b.check_in ELSE 0 END)
            AS BIGINT) AS nights,
       CAST(SUM(x.total_cost) AS DECIMAL(22,2)) AS billed,
       CAST(SUM(x.paid) AS DECIMAL(22,2)) AS paid,
       CAST(SUM(x.balance) AS DECIMAL(23,2)) AS balance
FROM booking b JOIN guest g ON g.guest_id = b.guest_id
LEFT JOIN balance x ON x.booking_id = b.booking_id
GROUP BY g.guest_id, g.full_name
ORDER BY g.guest_id
"""

STAYS_WITHOUT_CHARGES = """
SELECT booking_id, guest_id, room_id FROM booking b
WHERE NOT EXISTS (SELECT 1 FROM charge c WHERE c.booking_id = b.booking_id)
"""

DISTINCT_CHARGES_ABOVE_30 = """
SELECT DISTINCT g.full_name, c.description, c.cost
FROM charge c JOIN booking b ON c.booking_id = b.booking_id
JOIN guest g ON b.guest_id = g.guest_id
WHERE c.cost > 30.00
"""

REVENUE_PER_MONTH = """
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS total_revenue
FROM payment GROUP BY 1 ORDER BY 1
"""

ROOMS_FREED_BEFORE_AS_OF = """
SELECT room_id, room_type_id,
       CASE WHEN status IS NOT NULL AND status <> 'Available'
             AND EXISTS (SELECT 1 FROM booking b WHERE b.room_id = r.room_id
                         AND b.check_out < DATE '2025-07-01')
            THEN 'Available' ELSE status END AS status,
       floor, description
FROM room r
"""

OVERLAPPING_STAY_PAIRS = """
SELECT a.room_id, a.booking_id AS booking_id_a, b.booking_id AS booking_id_b
FROM booking a JOIN booking b
  ON a.room_id = b.room_id AND a.booking_id < b.booking_id
 AND a.check_in < b.check_out AND a.check_out > b.check_in
"""

STAY_REQUEST_VIOLATIONS = """
SELECT booking_id, violations FROM (
  SELECT b.booking_id, list_sort(list_distinct(list_filter([
    CASE WHEN b.guest_id IS NULL OR NOT EXISTS (SELECT 1 FROM guest g WHERE g.guest_id = b.guest_id)
         THEN 'guest_fk' END,
    CASE WHEN b.room_id IS NULL OR NOT EXISTS (SELECT 1 FROM room r WHERE r.room_id = b.room_id)
         THEN 'room_fk' END,
    CASE WHEN b.check_in IS NULL OR b.check_out IS NULL THEN 'dates_required' END,
    CASE WHEN length(b.status) > 20 THEN 'status_length' END], lambda x: x IS NOT NULL))) AS violations
  FROM booking b) WHERE len(violations) > 0
"""

CHARGE_LINE_VIOLATIONS = """
SELECT charge_id, violations FROM (
  SELECT c.charge_id, list_sort(list_filter([
    CASE WHEN c.booking_id IS NULL OR NOT EXISTS (SELECT 1 FROM booking b WHERE b.booking_id = c.booking_id)
         THEN 'booking_fk' END,
    CASE WHEN c.description IS NULL THEN 'description_required' END,
    CASE WHEN length(c.description) > 100 THEN 'description_length' END,
    CASE WHEN c.cost IS NULL THEN 'cost_required' END,
    CASE WHEN c.cost IS NOT NULL AND TRY_CAST(c.cost AS DECIMAL(10,2)) IS NULL THEN 'cost_fits' END
  ], lambda x: x IS NOT NULL)) AS violations
  FROM charge c) WHERE len(violations) > 0
"""

GUEST_RECORD_VIOLATIONS = """
SELECT guest_id, violations FROM (
  SELECT guest_id, list_sort(list_filter([
    CASE WHEN full_name IS NULL THEN 'name_required' END,
    CASE WHEN length(full_name) > 100 THEN 'name_length' END,
    CASE WHEN length(phone) > 20 THEN 'phone_length' END,
    CASE WHEN length(email) > 100 THEN 'email_length' END,
    CASE WHEN length(national_id) > 20 THEN 'national_id_length' END
  ], lambda x: x IS NOT NULL)) AS violations
  FROM guest) WHERE len(violations) > 0
"""

STAY_RULE_COUNTS = """
SELECT 'room' AS table_name, 'room_type_fk' AS rule, COUNT(*) AS violations FROM room r
  WHERE r.room_type_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM room_type t WHERE t.room_type_id = r.room_type_id)
UNION ALL SELECT 'booking', 'guest_fk', COUNT(*) FROM booking b WHERE b.guest_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM guest g WHERE g.guest_id = b.guest_id)
UNION ALL SELECT 'booking', 'room_fk', COUNT(*) FROM booking b WHERE b.room_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM room r WHERE r.room_id = b.room_id)
UNION ALL SELECT 'booking', 'status_length', COUNT(*) FROM booking WHERE length(status) > 20
UNION ALL SELECT 'charge', 'booking_fk', COUNT(*) FROM charge c WHERE c.booking_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM booking b WHERE b.booking_id = c.booking_id)
UNION ALL SELECT 'charge', 'description_length', COUNT(*) FROM charge WHERE length(description) > 100
UNION ALL SELECT 'payment', 'booking_fk', COUNT(*) FROM payment p WHERE p.booking_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM booking b WHERE b.booking_id = p.booking_id)
UNION ALL SELECT 'payment', 'method_length', COUNT(*) FROM payment WHERE length(method) > 50
UNION ALL SELECT 'guest', 'name_length', COUNT(*) FROM guest WHERE length(full_name) > 100
"""

CANCELLED_STAY_PURGE_COUNTS = """
WITH gone AS (SELECT DISTINCT booking_id FROM booking WHERE status = 'Cancelled')
SELECT 'booking' AS table_name, (SELECT COUNT(*) FROM booking) AS rows_before,
       (SELECT COUNT(*) FROM booking WHERE booking_id IN (SELECT booking_id FROM gone)) AS rows_deleted,
       (SELECT COUNT(*) FROM booking WHERE booking_id NOT IN (SELECT booking_id FROM gone)
          OR booking_id IS NULL) AS rows_after
UNION ALL
SELECT 'charge', (SELECT COUNT(*) FROM charge),
       (SELECT COUNT(*) FROM charge WHERE booking_id IN (SELECT booking_id FROM gone)),
       (SELECT COUNT(*) FROM charge WHERE booking_id NOT IN (SELECT booking_id FROM gone)
          OR booking_id IS NULL)
UNION ALL
SELECT 'payment', (SELECT COUNT(*) FROM payment),
       (SELECT COUNT(*) FROM payment WHERE booking_id IN (SELECT booking_id FROM gone)),
       (SELECT COUNT(*) FROM payment WHERE booking_id NOT IN (SELECT booking_id FROM gone)
          OR booking_id IS NULL)
"""

GUESTS_BLOCKED_FROM_PURGE = """
WITH asked AS (SELECT guest_id FROM guest WHERE phone IS NULL AND email IS NULL),
refs AS (
  SELECT a.guest_id,
         (SELECT COUNT(*) FROM booking b WHERE b.guest_id = a.guest_id) AS booking_refs,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM patient_med) m
           WHERE m.patient_id = a.guest_id) AS prescription_refs
  FROM asked a)
SELECT guest_id, booking_refs, prescription_refs FROM refs
WHERE booking_refs > 0 OR prescription_refs > 0
"""

WHOLE_CATALOGUE = """
SELECT service_id, service_name, service_type, price, status FROM service WHERE fragment = 'A'
UNION ALL
SELECT service_id, service_name, service_type, price, status FROM service WHERE fragment = 'B'
"""

FRAGMENT_ROW_COUNTS = f"""
SELECT 'service_a' AS table_name, COUNT(*) AS row_count FROM service WHERE fragment = 'A'
UNION ALL SELECT 'service_b', COUNT(*) FROM service WHERE fragment = 'B'
UNION ALL SELECT 'service_all', COUNT(*) FROM ({WHOLE_CATALOGUE})
"""

FRAGMENT_KEY_CHECKSUMS = f"""
SELECT 'service_a' AS table_name, CAST(SUM(service_id % 97) AS BIGINT) AS checksum
  FROM service WHERE fragment = 'A'
UNION ALL SELECT 'service_b', CAST(SUM(service_id % 97) AS BIGINT) FROM service WHERE fragment = 'B'
UNION ALL SELECT 'service_all', CAST(SUM(service_id % 97) AS BIGINT) FROM ({WHOLE_CATALOGUE})
"""

FRAGMENT_RECONCILIATION_LINE = f"""
WITH a AS (SELECT COUNT(*) n, CAST(SUM(service_id % 97) AS BIGINT) k FROM service WHERE fragment = 'A'),
     b AS (SELECT COUNT(*) n, CAST(SUM(service_id % 97) AS BIGINT) k FROM service WHERE fragment = 'B'),
     w AS (SELECT COUNT(*) n, CAST(SUM(service_id % 97) AS BIGINT) k FROM ({WHOLE_CATALOGUE}))
SELECT a.n AS a_rows, b.n AS b_rows, w.n AS all_rows, a.k AS a_checksum, b.k AS b_checksum,
       w.k AS all_checksum,
       (a.n + b.n = w.n AND COALESCE(a.k, 0) + COALESCE(b.k, 0) = COALESCE(w.k, 0)) AS balanced
FROM a, b, w
"""

CHANGED_SERVICES_BY_FRAGMENT = """
SELECT service_id, fragment, service_name FROM service
WHERE service_id IN (SELECT service_id FROM service_change WHERE service_id IS NOT NULL)
"""

MISROUTED_CATALOGUE_ROWS = """
SELECT service_id, fragment, CASE WHEN abs(service_id) % 2 = 1 THEN 'A' ELSE 'B' END AS expected_fragment
FROM service
WHERE fragment IS DISTINCT FROM (CASE WHEN abs(service_id) % 2 = 1 THEN 'A' ELSE 'B' END)
"""

CATALOGUE_ROUTED_BY_PARITY = f"""
SELECT DISTINCT service_id, service_name, service_type, price, status,
       CASE WHEN abs(service_id) % 2 = 1 THEN 'A' ELSE 'B' END AS fragment
FROM ({WHOLE_CATALOGUE})
"""

SERVICE_IDS_HELD_TWICE = """
SELECT service_id, COUNT(*) AS copies, list_sort(list_distinct(list(fragment))) AS fragments,
       COUNT(DISTINCT (service_name, service_type, price, status)) > 1 AS conflicting
FROM service GROUP BY service_id HAVING COUNT(*) > 1
"""

TOTALS_BY_SERVICE_TYPE = f"""
SELECT service_type, COUNT(*) AS service_count, CAST(SUM(price) AS DECIMAL(20,2)) AS total_price
FROM ({WHOLE_CATALOGUE}) GROUP BY service_type ORDER BY service_type NULLS LAST
"""

CATALOGUE_PRICE_STATS = f"""
SELECT COUNT(*) AS row_count, CAST(SUM(price) AS DECIMAL(20,2)) AS total_price,
       MAX(price) AS max_price
FROM ({WHOLE_CATALOGUE})
"""

CATALOGUE_ROWS_AGAINST_BUDGET = """
SELECT (SELECT COUNT(*) FROM service WHERE fragment = 'A')
     + (SELECT COUNT(*) FROM service WHERE fragment = 'B') AS main_rows,
       CAST(10 AS BIGINT) AS budget,
       (SELECT COUNT(*) FROM service WHERE fragment = 'A')
     + (SELECT COUNT(*) FROM service WHERE fragment = 'B') <= 10 AS within_budget
"""

DINING_PRICES_RAISED = """
SELECT service_id, service_name, service_type,
       CASE WHEN fragment = 'A' AND service_type = 'Dining'
            THEN CAST(price + 2.00 AS DECIMAL(10,2)) ELSE price END AS price,
       status, fragment
FROM service
"""

CATALOGUE_WITHOUT_INACTIVE = """
SELECT service_id, service_name, service_type, price, status, fragment FROM service
WHERE status IS DISTINCT FROM 'Inactive'
"""

FRAGMENT_A_RULE_COUNTS = """
SELECT 'price_non_negative' AS rule, COUNT(*) FILTER (WHERE price < 0) AS violations
  FROM service WHERE fragment = 'A'
UNION ALL SELECT 'status_domain',
       COUNT(*) FILTER (WHERE status NOT IN ('Active', 'Inactive', 'Pending'))
  FROM service WHERE fragment = 'A'
UNION ALL SELECT 'name_required', COUNT(*) FILTER (WHERE service_name IS NULL)
  FROM service WHERE fragment = 'A'
"""

FRAGMENT_A_ROW_VIOLATIONS = """
SELECT service_id, violations FROM (
  SELECT service_id, list_sort(list_filter([
    CASE WHEN price < 0 THEN 'price_non_negative' END,
    CASE WHEN status NOT IN ('Active', 'Inactive', 'Pending') THEN 'status_domain' END,
    CASE WHEN service_name IS NULL THEN 'name_required' END], lambda x: x IS NOT NULL)) AS violations
  FROM service WHERE fragment = 'A') WHERE len(violations) > 0
"""

FRAGMENT_A_AFTER_CHANGES = """
WITH versions AS (
  SELECT service_id, 0 AS is_change, 0 AS seq, 'upsert' AS op,
         service_name, service_type, price, status
  FROM service WHERE fragment = 'A'
  UNION ALL
  SELECT DISTINCT service_id, 1, seq, op, service_name, service_type, price, status
  FROM service_change WHERE op IN ('upsert', 'delete') AND service_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY is_change DESC, seq DESC) AS rn
  FROM versions)
SELECT service_id, service_name, service_type, price, status FROM ranked
WHERE rn = 1 AND op = 'upsert'
"""

TOTALS_BY_TYPE_AFTER_CHANGES = f"""
SELECT service_type, COUNT(*) AS service_count, CAST(SUM(price) AS DECIMAL(20,2)) AS total_price
FROM ({FRAGMENT_A_AFTER_CHANGES}
      UNION ALL
      SELECT service_id, service_name, service_type, price, status FROM service WHERE fragment = 'B')
GROUP BY service_type
"""

CHANGE_TRANSACTION_VERDICTS = """
WITH log AS (SELECT DISTINCT * FROM service_change),
checked AS (
  SELECT txn_id, list_filter([
    CASE WHEN op IN ('upsert', 'delete') AND service_id IS NULL THEN 'key_required' END,
    CASE WHEN op = 'upsert' AND price < 0 THEN 'price_non_negative' END,
    CASE WHEN op = 'upsert' AND status NOT IN ('Active', 'Inactive', 'Pending') THEN 'status_domain' END,
    CASE WHEN op = 'upsert' AND service_name IS NULL THEN 'name_required' END
  ], lambda x: x IS NOT NULL) AS v
  FROM log)
SELECT txn_id, len(list_distinct(flatten(list(v)))) = 0 AS accepted, COUNT(*) AS row_count,
       list_sort(list_distinct(flatten(list(v)))) AS failed_rules
FROM checked GROUP BY txn_id
"""

_TOTALS_REPLAYED = """
WITH log AS (SELECT DISTINCT seq, op, changed_at, service_id, price FROM service_change),
statements AS (SELECT seq, MIN(changed_at) AS changed_at FROM log GROUP BY seq),
versions AS (
  SELECT service_id, NULL::BIGINT AS seq, 0 AS is_change, price AS v FROM service WHERE fragment = 'A'
  UNION ALL
  SELECT service_id, seq, 1, CASE WHEN op = 'upsert' THEN price END
  FROM log WHERE op IN ('upsert', 'delete') AND service_id IS NOT NULL),
ranked AS (
  SELECT s.seq AS at_seq, v.service_id, v.v,
         row_number() OVER (PARTITION BY s.seq, v.service_id
                            ORDER BY v.is_change DESC, v.seq DESC) AS rn
  FROM statements s JOIN versions v ON v.is_change = 0 OR v.seq <= s.seq),
state AS (SELECT at_seq, service_id, v FROM ranked WHERE rn = 1),
totals AS (
  SELECT s.seq, s.changed_at, CAST(SUM(st.v) AS DECIMAL(20,2)) AS aft_total
  FROM statements s LEFT JOIN state st ON st.at_seq = s.seq
  GROUP BY s.seq, s.changed_at)
"""

AUDIT_TRAIL_PREVIOUS_TOTAL = _TOTALS_REPLAYED + """
SELECT seq,
       CASE WHEN row_number() OVER (ORDER BY seq) = 1 THEN CAST(0 AS DECIMAL(20,2))
            ELSE lag(aft_total) OVER (ORDER BY seq) END AS bef_total,
       aft_total, changed_at, 'SERVICE_TOTAL' AS key_col
FROM totals
"""

AUDIT_TRAIL_HIGHEST_EARLIER_TOTAL = _TOTALS_REPLAYED + """
SELECT seq,
       CAST(COALESCE(MAX(aft_total) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING), 0) AS DECIMAL(20,2)) AS bef_total,
       aft_total, changed_at, 'SERVICE_TOTAL' AS key_col
FROM totals
"""

NEWEST_AUDIT_ROW = f"""
SELECT * FROM ({AUDIT_TRAIL_PREVIOUS_TOTAL}) ORDER BY changed_at DESC, seq DESC LIMIT 1
"""

PRICES_OVER_LIMIT_FLAGS = """
SELECT DISTINCT seq, service_id, price, CASE WHEN price > 90.00 THEN 1 ELSE 0 END AS alert
FROM service_change WHERE op = 'upsert'
"""

PRICE_LIMIT_DECISIONS = """
SELECT DISTINCT seq, service_id, price, NOT COALESCE(price > 90.00, FALSE) AS accepted
FROM service_change WHERE op = 'upsert'
"""

PRICE_LIMIT_REJECTIONS = """
SELECT DISTINCT seq, service_id, price, -20001 AS error_code,
       'Service price ' || CAST(price AS VARCHAR) || ' exceeds maximum allowed threshold of 90.00'
         AS message
FROM service_change WHERE op = 'upsert' AND price > 90.00
"""

FRAGMENT_A_AFTER_CHANGE_CYCLE = """
WITH log AS (SELECT DISTINCT * FROM service_change),
bad_txn AS (
  SELECT DISTINCT txn_id FROM log
  WHERE (op IN ('upsert', 'delete') AND service_id IS NULL)
     OR (op = 'upsert' AND (price < 0 OR status NOT IN ('Active', 'Inactive', 'Pending')
                            OR service_name IS NULL))),
admitted AS (SELECT * FROM log WHERE txn_id NOT IN (SELECT txn_id FROM bad_txn)),
bad_seq AS (SELECT DISTINCT seq FROM admitted WHERE op = 'upsert' AND price > 90.00),
applied AS (SELECT * FROM admitted WHERE seq NOT IN (SELECT seq FROM bad_seq)),
versions AS (
  SELECT service_id, 0 AS is_change, 0 AS seq, 'upsert' AS op,
         service_name, service_type, price, status
  FROM service WHERE fragment = 'A'
  UNION ALL
  SELECT service_id, 1, seq, op, service_name, service_type, price, status
  FROM applied WHERE op IN ('upsert', 'delete') AND service_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY is_change DESC, seq DESC) AS rn
  FROM versions)
SELECT service_id, service_name, service_type, price, status FROM ranked
WHERE rn = 1 AND op = 'upsert'
"""

CHOSEN_SERVICE_PURCHASES = """
SELECT p.service_booking_id, s.service_id, s.service_name, g.full_name AS guest_name,
       p.booking_date
FROM service s
JOIN (SELECT DISTINCT * FROM service_booking) p ON p.service_id = s.service_id
JOIN guest g ON g.guest_id = p.guest_id
WHERE s.fragment = 'A' AND s.service_id IN (1, 3, 5)
ORDER BY p.booking_date, p.service_booking_id
"""

PURCHASE_VIOLATIONS = """
SELECT service_booking_id, violations FROM (
  SELECT service_booking_id, list_sort(list_filter([
    CASE WHEN amount <= 0 THEN 'amount_positive' END,
    CASE WHEN booking_date > TIMESTAMP '2025-07-01 00:00:00' THEN 'date_not_future' END,
    CASE WHEN guest_id IS NULL THEN 'guest_required' END,
    CASE WHEN service_id IS NULL THEN 'service_required' END], lambda x: x IS NOT NULL)) AS violations
  FROM (SELECT DISTINCT * FROM service_booking)) WHERE len(violations) > 0
"""

PURCHASE_IDS_STORED_TWICE = """
SELECT service_booking_id, COUNT(*) AS copies,
       COUNT(DISTINCT (guest_id, service_id, booking_date, amount)) = 1 AS identical
FROM service_booking GROUP BY service_booking_id HAVING COUNT(*) > 1
"""

ROW_COUNTS_BY_TABLE = """
SELECT table_name, row_count FROM (
  SELECT 'room_type' AS table_name, COUNT(*) AS row_count FROM room_type
  UNION ALL SELECT 'room', COUNT(*) FROM room
  UNION ALL SELECT 'guest', COUNT(*) FROM guest
  UNION ALL SELECT 'booking', COUNT(*) FROM booking
  UNION ALL SELECT 'charge', COUNT(*) FROM charge
  UNION ALL SELECT 'payment', COUNT(*) FROM payment
  UNION ALL SELECT 'service', COUNT(*) FROM service
  UNION ALL SELECT 'service_booking', COUNT(*) FROM service_booking
  UNION ALL SELECT 'service_change', COUNT(*) FROM service_change
  UNION ALL SELECT 'hier', COUNT(*) FROM hier
  UNION ALL SELECT 'triple', COUNT(*) FROM triple
  UNION ALL SELECT 'patient_med', COUNT(*) FROM patient_med) ORDER BY table_name
"""

HIERARCHY_PATHS = """
WITH RECURSIVE edges AS (SELECT DISTINCT parent_id, child_id FROM hier WHERE child_id IS NOT NULL),
walk(child_id, root_id, depth, path) AS (
  SELECT child_id, child_id, 0, CAST(child_id AS VARCHAR) FROM edges WHERE parent_id IS NULL
  UNION ALL
  SELECT e.child_id, w.root_id, w.depth + 1, w.path || '->' || CAST(e.child_id AS VARCHAR)
  FROM walk w JOIN edges e ON e.parent_id = w.child_id)
SELECT child_id, root_id, CAST(depth AS INTEGER) AS depth, path FROM walk
"""

HIERARCHY_NAMED_NODES = f"""
SELECT h.child_id, h.root_id, h.depth, s.service_name,
       CASE WHEN h.depth = 0 THEN 'ROOT' WHEN h.depth = 1 THEN 'CATEGORY' ELSE 'SERVICE' END
         AS node_type
FROM ({HIERARCHY_PATHS}) h LEFT JOIN ({WHOLE_CATALOGUE}) s ON s.service_id = h.child_id
ORDER BY h.root_id, h.depth, h.child_id
"""

SUPERCLASS_CHAINS = """
WITH RECURSIVE facts AS (
  SELECT DISTINCT s, o FROM triple WHERE p = 'isA' AND s IS NOT NULL AND o IS NOT NULL),
chains(subclass, superclass, depth) AS (
  SELECT s, o, 1 FROM facts
  UNION
  SELECT c.subclass, f.o, c.depth + 1 FROM chains c JOIN facts f ON c.superclass = f.s)
SELECT subclass, superclass, CAST(depth AS INTEGER) AS depth FROM chains
ORDER BY subclass, depth, superclass
"""

HIERARCHY_FAULTS = """
WITH RECURSIVE edges AS (SELECT DISTINCT parent_id, child_id FROM hier WHERE child_id IS NOT NULL),
reached(node) AS (
  SELECT child_id FROM edges WHERE parent_id IS NULL
  UNION
  SELECT e.child_id FROM reached r JOIN edges e ON e.parent_id = r.node),
links AS (SELECT parent_id AS a, child_id AS b FROM edges WHERE parent_id IS NOT NULL),
reach(a, b) AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT child_id AS node_id, 'several_parents' AS problem FROM edges
  WHERE parent_id IS NOT NULL GROUP BY child_id HAVING COUNT(*) >= 2
UNION ALL
SELECT DISTINCT parent_id, 'dangling_parent' FROM edges
  WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT child_id FROM edges)
UNION ALL
SELECT DISTINCT a, 'cycle' FROM reach WHERE a = b
UNION ALL
SELECT DISTINCT child_id, 'unreachable' FROM edges
  WHERE child_id NOT IN (SELECT node FROM reached)
"""

_PRESCRIPTIONS_CHECKED = """
WITH meds AS (SELECT DISTINCT * FROM patient_med),
checked AS (
  SELECT m.*, list_sort(list_filter([
    CASE WHEN m.patient_id IS NULL OR NOT EXISTS (SELECT 1 FROM guest g WHERE g.guest_id = m.patient_id)
         THEN 'patient_fk' END,
    CASE WHEN m.med_name IS NULL THEN 'name_required' END,
    CASE WHEN length(m.med_name) > 80 THEN 'name_length' END,
    CASE WHEN m.dose_mg < 0 THEN 'dose_non_negative' END,
    CASE WHEN m.end_dt < m.start_dt THEN 'date_order' END,
    CASE WHEN (SELECT COUNT(*) FROM meds o WHERE o.patient_med_id = m.patient_med_id) > 1
         THEN 'key_unique' END], lambda x: x IS NOT NULL)) AS violations
  FROM meds m)
"""

PRESCRIPTION_VIOLATIONS = _PRESCRIPTIONS_CHECKED + """
SELECT patient_med_id, violations FROM checked WHERE len(violations) > 0
"""

ACCEPTED_PRESCRIPTIONS_WITH_PATIENT = _PRESCRIPTIONS_CHECKED + """
SELECT c.patient_med_id, g.full_name AS patient_name, c.med_name, c.dose_mg, c.start_dt, c.end_dt
FROM checked c JOIN guest g ON g.guest_id = c.patient_id
WHERE len(c.violations) = 0 ORDER BY c.patient_med_id
"""

ACTIVE_PRESCRIPTIONS_PER_PATIENT = _PRESCRIPTIONS_CHECKED + """
SELECT c.patient_id, g.full_name AS patient_name, COUNT(*) AS active_prescriptions,
       COUNT(DISTINCT c.med_name) AS medicines,
       CAST(SUM(c.dose_mg) AS DECIMAL(16,2)) AS total_dose_mg
FROM checked c JOIN guest g ON g.guest_id = c.patient_id
WHERE len(c.violations) = 0 AND c.start_dt <= DATE '2025-07-01'
  AND (c.end_dt IS NULL OR c.end_dt >= DATE '2025-07-01')
GROUP BY c.patient_id, g.full_name
ORDER BY c.patient_id
"""

PRESCRIPTION_RULE_COUNTS = """
WITH meds AS (SELECT DISTINCT * FROM patient_med)
SELECT 'patient_fk' AS rule, COUNT(*) AS violations FROM meds m
  WHERE m.patient_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM guest g WHERE g.guest_id = m.patient_id)
UNION ALL SELECT 'name_required', COUNT(*) FROM meds WHERE med_name IS NULL
UNION ALL SELECT 'name_length', COUNT(*) FROM meds WHERE length(med_name) > 80
UNION ALL SELECT 'dose_non_negative', COUNT(*) FROM meds WHERE dose_mg < 0
UNION ALL SELECT 'date_order', COUNT(*) FROM meds WHERE end_dt < start_dt
"""

SUBTREE_CATALOGUE_PRICES = """
WITH RECURSIVE e AS (SELECT DISTINCT parent_id, child_id FROM hier WHERE child_id IS NOT NULL),
reached(node) AS (
  SELECT child_id FROM e WHERE parent_id IS NULL
  UNION SELECT e.child_id FROM reached JOIN e ON e.parent_id = reached.node),
below(ancestor_id, node_id) AS (
  SELECT node, node FROM reached
  UNION SELECT b.ancestor_id, e.child_id FROM below b JOIN e ON e.parent_id = b.node_id),
catalogue AS (SELECT service_id, price FROM service WHERE fragment IN ('A', 'B'))
SELECT b.ancestor_id AS node_id, COUNT(DISTINCT b.node_id) - 1 AS descendants,
       COUNT(c.service_id) AS catalogue_rows, CAST(SUM(c.price) AS DECIMAL(20,2)) AS total_price
FROM below b LEFT JOIN catalogue c ON c.service_id = b.node_id
GROUP BY b.ancestor_id ORDER BY node_id
"""

PRICE_BEFORE_AND_AFTER_EACH_CHANGE = """
WITH log AS (
  SELECT DISTINCT seq, op, service_id, CASE WHEN op = 'upsert' THEN price END AS price
  FROM service_change WHERE op IN ('upsert', 'delete') AND service_id IS NOT NULL),
versions AS (
  SELECT service_id, CAST(-9223372036854775808 AS BIGINT) AS seq, NULL AS op, price
  FROM service WHERE fragment = 'A'
  UNION ALL SELECT service_id, seq, op, price FROM log),
ordered AS (
  SELECT *, LAG(price) OVER (PARTITION BY service_id ORDER BY seq) AS price_before
  FROM versions)
SELECT seq, service_id, op, price_before, price AS price_after
FROM ordered WHERE op IS NOT NULL ORDER BY seq, service_id
"""

PURCHASES_PER_SERVICE_AND_MONTH = """
SELECT service_id, CAST(date_trunc('month', booking_date) AS DATE) AS month,
       COUNT(*) AS purchases, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount
FROM (SELECT DISTINCT * FROM service_booking)
GROUP BY service_id, CAST(date_trunc('month', booking_date) AS DATE)
ORDER BY service_id NULLS LAST, month NULLS LAST
"""

# Occupancy of the stays in ``booking`` per room type and month, from a calendar of
# months joined to every stay it overlaps. The occupancy job applies the same
# computation to the admitted stays only.
OCCUPANCY_OF_STAYS_BY_MONTH = """
WITH stay AS (SELECT room_id, check_in, check_out FROM booking WHERE check_out > check_in),
calendar AS (
  SELECT CAST(m AS DATE) AS month FROM (
    SELECT unnest(generate_series(CAST(date_trunc('month', MIN(check_in)) AS TIMESTAMP),
                                  CAST(MAX(check_out) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m
    FROM stay)),
piece AS (
  SELECT r.room_type_id, c.month,
         datediff('day', greatest(s.check_in, c.month),
                  least(s.check_out, CAST(c.month + INTERVAL 1 MONTH AS DATE))) AS nights
  FROM stay s
  JOIN calendar c ON c.month < s.check_out AND c.month + INTERVAL 1 MONTH > s.check_in
  JOIN room r ON r.room_id = s.room_id),
used AS (SELECT room_type_id, month, COUNT(*) AS stays, SUM(nights) AS occupied_nights
         FROM piece GROUP BY room_type_id, month),
cap AS (SELECT room_type_id, COUNT(*) AS rooms FROM room GROUP BY room_type_id),
line AS (
  SELECT u.room_type_id, t.type_name, u.month, u.stays, u.occupied_nights,
         CAST(c.rooms * day(last_day(u.month)) AS BIGINT) AS room_nights
  FROM used u JOIN cap c ON c.room_type_id = u.room_type_id
  JOIN room_type t ON t.room_type_id = u.room_type_id)
SELECT room_type_id, type_name, month, stays, occupied_nights, room_nights,
       CAST(CAST(occupied_nights * 10000 // room_nights
                 + CASE WHEN 2 * (occupied_nights * 10000 % room_nights) >= room_nights
                        THEN 1 ELSE 0 END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(7,2)) AS occupancy_pct
FROM line
"""

STAYS_BILLED_BY_DATED_RATE = """
WITH night AS (
  SELECT b.booking_id, r.room_type_id, CAST(unnest(generate_series(
           b.check_in, b.check_out - 1, INTERVAL 1 DAY)) AS DATE) AS d
  FROM booking b JOIN room r ON r.room_id = b.room_id
  WHERE b.check_out > b.check_in),
rated AS (
  SELECT n.booking_id, n.d, rt.price_per_night,
         arg_max(q.nightly_rate, (q.valid_from, q.rate_id)) AS rate
  FROM night n JOIN room_type rt ON rt.room_type_id = n.room_type_id
  LEFT JOIN room_rate q ON q.room_type_id = n.room_type_id AND q.valid_from <= n.d
        AND (q.valid_to IS NULL OR n.d <= q.valid_to)
  GROUP BY ALL),
room_cost AS (
  SELECT booking_id, COUNT(*) AS nights, SUM(COALESCE(rate, price_per_night)) AS cost
  FROM rated GROUP BY booking_id),
extras AS (SELECT booking_id, SUM(cost) AS cost FROM charge GROUP BY booking_id)
SELECT b.booking_id, g.full_name, rt.type_name, COALESCE(c.nights, 0) AS nights,
       CAST(COALESCE(c.cost, 0) AS DECIMAL(20,2)) AS room_cost,
       CAST(COALESCE(c.cost, 0) + COALESCE(e.cost, 0) AS DECIMAL(21,2)) AS total_cost
FROM booking b
JOIN guest g ON g.guest_id = b.guest_id
JOIN room r ON r.room_id = b.room_id
JOIN room_type rt ON rt.room_type_id = r.room_type_id
LEFT JOIN room_cost c ON c.booking_id = b.booking_id
LEFT JOIN extras e ON e.booking_id = b.booking_id
"""

FREE_NIGHTS_PER_ROOM = """
WITH taken AS (
  SELECT DISTINCT room_id, CAST(unnest(generate_series(
           check_in, check_out - 1, INTERVAL 1 DAY)) AS DATE) AS d
  FROM booking WHERE check_out > check_in),
starts AS (
  SELECT room_id, DATE '2025-07-01' AS d FROM room
  UNION SELECT room_id, d + 1 FROM taken WHERE d >= DATE '2025-07-01'),
free AS (SELECT * FROM starts s WHERE NOT EXISTS (
  SELECT 1 FROM taken t WHERE t.room_id = s.room_id AND t.d = s.d))
SELECT r.room_id, r.room_type_id, f.d AS free_from,
       (SELECT MIN(t.d) FROM taken t WHERE t.room_id = f.room_id AND t.d > f.d) AS free_until
FROM free f JOIN room r ON r.room_id = f.room_id
"""

GUESTS_MERGED_BY_NATIONAL_ID = """
WITH person AS (
  SELECT *, CASE WHEN trim(national_id, ' ') <> '' THEN MIN(guest_id) OVER (PARTITION BY national_id)
                 ELSE guest_id END AS survivor FROM guest),
refs AS (
  SELECT 'b' AS kind, guest_id FROM (SELECT DISTINCT * FROM booking)
  UNION ALL SELECT 's', guest_id FROM (SELECT DISTINCT * FROM service_booking)
  UNION ALL SELECT 'p', patient_id FROM (SELECT DISTINCT * FROM patient_med)),
counts AS (
  SELECT survivor, COUNT(*) FILTER (kind = 'b') AS b, COUNT(*) FILTER (kind = 's') AS s,
         COUNT(*) FILTER (kind = 'p') AS p
  FROM refs JOIN person USING (guest_id) GROUP BY survivor)
SELECT g.guest_id, g.full_name,
       (SELECT phone FROM person x WHERE x.survivor = g.guest_id AND phone IS NOT NULL
        ORDER BY x.guest_id LIMIT 1) AS phone,
       (SELECT email FROM person x WHERE x.survivor = g.guest_id AND email IS NOT NULL
        ORDER BY x.guest_id LIMIT 1) AS email,
       g.national_id,
       (SELECT COUNT(*) FROM person x WHERE x.survivor = g.guest_id) AS merged_records,
       COALESCE(b, 0) AS booking_count, COALESCE(s, 0) AS purchase_count,
       COALESCE(p, 0) AS prescription_count
FROM person g LEFT JOIN counts c ON c.survivor = g.guest_id
WHERE g.guest_id = g.survivor
"""

# Open-ended prescriptions are followed to a day after all others have ended.
COURSES_PER_MEDICINE = """
WITH med AS (
  SELECT DISTINCT patient_med_id, patient_id, lower(trim(med_name, ' ')) AS medicine, start_dt,
         COALESCE(end_dt, DATE '2030-01-01') AS end_dt, COALESCE(dose_mg, 0) AS dose
  FROM patient_med
  WHERE patient_id IN (SELECT guest_id FROM guest) AND length(med_name) <= 80
    AND (dose_mg IS NULL OR dose_mg >= 0) AND (end_dt IS NULL OR end_dt >= start_dt)),
day AS (
  SELECT patient_id, medicine, d, SUM(dose) AS dose, COUNT(*) FILTER (d = start_dt) AS started
  FROM (SELECT *, CAST(unnest(generate_series(start_dt, end_dt, INTERVAL 1 DAY)) AS DATE) AS d
        FROM med) GROUP BY ALL),
run AS (
  SELECT *, d - CAST(row_number() OVER (PARTITION BY patient_id, medicine ORDER BY d) AS INTEGER)
         AS island FROM day)
SELECT patient_id, medicine, MIN(d) AS start_dt, NULLIF(MAX(d), DATE '2030-01-01') AS end_dt,
       CAST(SUM(started) AS BIGINT) AS prescriptions, CAST(MAX(dose) AS DECIMAL(16,2)) AS peak_dose_mg
FROM run GROUP BY patient_id, medicine, island
"""

PROPERTIES_WITH_INHERITANCE = """
WITH RECURSIVE fact AS (
  SELECT DISTINCT s, p, o FROM triple WHERE s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL),
up(s, o, n) AS (
  SELECT DISTINCT s, s, 0 FROM fact
  UNION SELECT u.s, f.o, u.n + 1 FROM up u JOIN fact f ON f.s = u.o AND f.p = 'isA'
  WHERE u.n < 50)
SELECT u.s AS subject, f.p AS predicate, f.o AS object, CAST(MIN(u.n) AS INTEGER) AS distance
FROM up u JOIN fact f ON f.s = u.o AND f.p <> 'isA' GROUP BY ALL
"""

PURCHASES_AGAINST_LIST_PRICE = """
WITH purchase AS (SELECT DISTINCT * FROM service_booking),
change AS (SELECT DISTINCT seq, op, changed_at, service_id, price FROM service_change
           WHERE op IN ('upsert', 'delete')),
latest AS (
  SELECT b.service_booking_id, arg_max((c.op, c.price), c.seq) AS r
  FROM purchase b JOIN change c ON c.service_id = b.service_id AND c.changed_at <= b.booking_date
  GROUP BY b.service_booking_id),
priced AS (
  SELECT b.service_booking_id, b.service_id, b.amount,
         CASE WHEN b.booking_date IS NULL THEN NULL
              WHEN l.r[1] = 'upsert' THEN l.r[2]
              WHEN l.r IS NULL AND a.service_id IS NOT NULL THEN a.price
              ELSE z.price END AS list_price
  FROM purchase b LEFT JOIN latest l USING (service_booking_id)
  LEFT JOIN service a ON a.service_id = b.service_id AND a.fragment = 'A'
  LEFT JOIN service z ON z.service_id = b.service_id AND z.fragment = 'B')
SELECT *, CAST(amount - list_price AS DECIMAL(11,2)) AS difference FROM priced
"""

# Job name -> statement stating its result.
CATALOGUE_PRICE_ALERTS = """
SELECT service_id, fragment, price, CAST(COALESCE(price > 90, FALSE) AS INTEGER) AS alert FROM service
"""

SPENT_IN_TEN_DAYS = """
WITH input AS (
  SELECT DISTINCT * FROM service_booking
  WHERE guest_id IS NOT NULL AND booking_date <= TIMESTAMP '2025-07-01 00:00:00')
SELECT service_booking_id, guest_id, booking_date, COUNT(*) OVER recent AS recent_count,
       CAST(SUM(COALESCE(amount, 0)) OVER recent AS DECIMAL(20,2)) AS recent_spend
FROM input
WINDOW recent AS (PARTITION BY guest_id ORDER BY booking_date
                  RANGE BETWEEN INTERVAL 240 HOURS PRECEDING AND CURRENT ROW)
"""

QUERIES: dict[str, str] = {
    "rate_calendar_bill": STAYS_BILLED_BY_DATED_RATE,
    "room_free_windows": FREE_NIGHTS_PER_ROOM,
    "merge_duplicate_guests": GUESTS_MERGED_BY_NATIONAL_ID,
    "medication_courses": COURSES_PER_MEDICINE,
    "inherited_facts": PROPERTIES_WITH_INHERITANCE,
    "purchase_price_check": PURCHASES_AGAINST_LIST_PRICE,
    "booking_total_cost": BILL_PER_STAY,
    "bookings_without_charges": STAYS_WITHOUT_CHARGES,
    "booking_balances": BALANCE_PER_STAY,
    "guest_stay_summary": STAYS_AND_BALANCE_PER_GUEST,
    "distinct_high_charges": DISTINCT_CHARGES_ABOVE_30,
    "monthly_revenue": REVENUE_PER_MONTH,
    "free_rooms_after_checkout": ROOMS_FREED_BEFORE_AS_OF,
    "overlapping_booking_pairs": OVERLAPPING_STAY_PAIRS,
    "validate_bookings": STAY_REQUEST_VIOLATIONS,
    "validate_charges": CHARGE_LINE_VIOLATIONS,
    "validate_guests": GUEST_RECORD_VIOLATIONS,
    "stays_rule_summary": STAY_RULE_COUNTS,
    "delete_booking_cascade": CANCELLED_STAY_PURGE_COUNTS,
    "blocked_guest_deletes": GUESTS_BLOCKED_FROM_PURGE,
    "recombine_services": WHOLE_CATALOGUE,
    "reconcile_fragment_counts": FRAGMENT_ROW_COUNTS,
    "reconcile_fragment_checksums": FRAGMENT_KEY_CHECKSUMS,
    "fragment_reconciliation_report": FRAGMENT_RECONCILIATION_LINE,
    "locate_services_in_fragments": CHANGED_SERVICES_BY_FRAGMENT,
    "misrouted_services": MISROUTED_CATALOGUE_ROWS,
    "fragment_services": CATALOGUE_ROUTED_BY_PARITY,
    "global_service_key_check": SERVICE_IDS_HELD_TWICE,
    "service_totals_by_type": TOTALS_BY_SERVICE_TYPE,
    "service_price_global_stats": CATALOGUE_PRICE_STATS,
    "row_budget": CATALOGUE_ROWS_AGAINST_BUDGET,
    "raise_service_price": DINING_PRICES_RAISED,
    "delete_inactive_services": CATALOGUE_WITHOUT_INACTIVE,
    "service_catalog_rule_summary": FRAGMENT_A_RULE_COUNTS,
    "validate_service_catalog": FRAGMENT_A_ROW_VIOLATIONS,
    "apply_service_changes": FRAGMENT_A_AFTER_CHANGES,
    "admit_change_transactions": CHANGE_TRANSACTION_VERDICTS,
    "audit_service_totals": AUDIT_TRAIL_PREVIOUS_TOTAL,
    "audit_service_totals_high_water": AUDIT_TRAIL_HIGHEST_EARLIER_TOTAL,
    "service_price_changes": PRICE_BEFORE_AND_AFTER_EACH_CHANGE,
    "latest_audit_row": NEWEST_AUDIT_ROW,
    "flag_over_limit": PRICES_OVER_LIMIT_FLAGS,
    "limit_function_in_sql": CATALOGUE_PRICE_ALERTS,
    "enforce_price_limit": PRICE_LIMIT_REJECTIONS,
    "service_totals_after_changes": TOTALS_BY_TYPE_AFTER_CHANGES,
    "catalogue_change_cycle": FRAGMENT_A_AFTER_CHANGE_CYCLE,
    "service_bookings_for_services": CHOSEN_SERVICE_PURCHASES,
    "service_revenue_by_month": PURCHASES_PER_SERVICE_AND_MONTH,
    "recent_guest_spend": SPENT_IN_TEN_DAYS,
    "validate_service_bookings": PURCHASE_VIOLATIONS,
    "duplicate_service_booking_keys": PURCHASE_IDS_STORED_TWICE,
    "table_census": ROW_COUNTS_BY_TABLE,
    "hierarchy_expand": HIERARCHY_PATHS,
    "hierarchy_report": HIERARCHY_NAMED_NODES,
    "hierarchy_integrity": HIERARCHY_FAULTS,
    "transitive_inference": SUPERCLASS_CHAINS,
    "hierarchy_rollup_prices": SUBTREE_CATALOGUE_PRICES,
    "validate_prescriptions": PRESCRIPTION_VIOLATIONS,
    "prescription_report": ACCEPTED_PRESCRIPTIONS_WITH_PATIENT,
    "active_prescriptions": ACTIVE_PRESCRIPTIONS_PER_PATIENT,
    "prescription_rule_summary": PRESCRIPTION_RULE_COUNTS,
    "stream_apply_service_changes": FRAGMENT_A_AFTER_CHANGES,
    "stream_audit_totals": AUDIT_TRAIL_PREVIOUS_TOTAL,
    "stream_limit_guard": PRICE_LIMIT_DECISIONS,
    "stream_validate_service_bookings": PURCHASE_VIOLATIONS,
}
