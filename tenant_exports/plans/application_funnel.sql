-- Candidates per tenant who applied, got an offer and got a start date.
SELECT c.tenant, count(*) AS candidates
  , count(*) FILTER (WHERE EXISTS (
      SELECT 1 FROM position_candidate pc WHERE pc.candidate_id = c.id AND pc.tenant = c.tenant)) AS applied
  , count(*) FILTER (WHERE EXISTS (
      SELECT 1 FROM position_candidate pc JOIN offer o ON o.position_candidate_id = pc.id AND o.tenant = pc.tenant
      WHERE pc.candidate_id = c.id AND pc.tenant = c.tenant)) AS offered
  , count(*) FILTER (WHERE EXISTS (
      SELECT 1 FROM position_candidate pc JOIN offer o ON o.position_candidate_id = pc.id AND o.tenant = pc.tenant
      JOIN offer_personal_info opi ON opi.offer_id = o.id AND opi.tenant = o.tenant
      WHERE pc.candidate_id = c.id AND pc.tenant = c.tenant AND opi.start_date IS NOT NULL)) AS started
FROM candidate c
GROUP BY c.tenant
