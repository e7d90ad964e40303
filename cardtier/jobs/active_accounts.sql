-- active_accounts: Accounts whose record status counts as active (status 1).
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
)
SELECT account_id, code_id, status_id FROM accounts WHERE status_id = 1
