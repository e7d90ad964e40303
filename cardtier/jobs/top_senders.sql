-- top_senders: The k busiest inbound senders (a top-k report: the limit is the feature).
-- Addresses are normalised as the sync does: strip the whitespace set W at
-- both ends, then lower-case ('İ' maps to 'i' plus U+0307, as in Unicode's
-- full lower-case mapping, which this engine's lower() lacks).
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
norm_regs AS (
  SELECT account_id, email,
         lower(replace(trim(email, (SELECT w FROM ws)), 'İ', 'i' || chr(775))) AS normalized
  FROM registrations
),
assigned AS (
  SELECT a.account_id, a.code_id, t.tier, t.priority
  FROM accounts a
  JOIN tier_codes tc ON tc.code_id = a.code_id
  JOIN tiers t ON t.tier = tc.tier
  WHERE a.status_id = 1
),
cand AS (
  SELECT s.account_id, s.code_id, s.tier, s.priority, r.normalized AS email
  FROM assigned s JOIN norm_regs r ON r.account_id = s.account_id
  WHERE contains(r.normalized, '@') AND NOT ends_with(r.normalized, '@staff.example')
),
dist AS (SELECT DISTINCT tier, priority, email FROM cand),
lists AS (
  SELECT t.tier, t.priority, b.email
  FROM (SELECT email, min(priority) AS p FROM cand GROUP BY email) b
  JOIN tiers t ON t.priority = b.p
),
msg AS (
  SELECT message_id, received_at AT TIME ZONE 'UTC' AS received_at, ingested_at AT TIME ZONE 'UTC' AS ingested_at,
         coalesce("type".inbound, false) AS is_inbound,
         sender.email.email AS sender_raw,
         lower(replace(trim(sender.email.email, (SELECT w FROM ws)), 'İ', 'i' || chr(775))) AS sender_email,
         verdict, subject,
         coalesce(list_transform(flagged_rules, lambda r: r.name), []::VARCHAR[]) AS incoming
  FROM messages
),
tri AS (
  SELECT m.message_id, m.received_at, m.ingested_at, m.is_inbound, m.sender_email, m.sender_raw, m.verdict, m.incoming,
         t.tier, t.rule_name, t.banner_title, t.banner_body,
         CASE WHEN t.tier IS NOT NULL THEN list_append(m.incoming, t.rule_name) ELSE m.incoming END AS flagged_rules,
         CASE WHEN m.is_inbound AND (t.tier IS NOT NULL
                   OR coalesce(list_has_any(m.incoming, (SELECT list(rule_name) FROM tiers)), false)) THEN 'Benign'
              WHEN m.is_inbound AND m.verdict = 'malicious' THEN 'Malicious' END AS classification
  FROM msg m
  LEFT JOIN lists l ON m.is_inbound AND l.email = m.sender_email
  LEFT JOIN tiers t ON t.tier = l.tier
)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, sender_email) AS INTEGER) AS rank, sender_email, messages, tier
FROM (SELECT sender_email, tier, count(*) AS messages FROM tri WHERE is_inbound AND sender_email IS NOT NULL GROUP BY sender_email, tier)
ORDER BY messages DESC, sender_email LIMIT 20
