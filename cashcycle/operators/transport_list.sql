-- Carrier master.
SELECT id, transport_name, contact_person, mobile, created_at FROM transport
