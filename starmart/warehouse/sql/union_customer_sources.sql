SELECT 'access' AS source, row_no, id::VARCHAR AS customerid, company AS companyname, address, city,
       state_province AS region, country_region AS country, last_name AS lastname, first_name AS firstname,
       email_address AS emailaddress, job_title AS jobtitle, business_phone AS businessphone,
       home_phone AS homephone, mobile_phone AS mobilephone, fax_number AS faxnumber,
       zip_postal_code AS zippostalcode, web_page AS webpage, notes, attachments
FROM access_customers
UNION ALL BY NAME
SELECT 'sql' AS source, * FROM sql_customers
