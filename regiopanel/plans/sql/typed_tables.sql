-- Typed tables of the regional statistics model rebuilt from the raw inputs
-- (feed_pages, population_pages) with regular expressions over the XML text: entries,
-- dimension members, both facts and the population cube's total slice.
WITH
ok_pages AS (
  SELECT page_id, dataset, entity, skip, fetched_at, body
  FROM feed_pages WHERE http_status = 200 AND body IS NOT NULL
),
entry_props AS (
  SELECT page_id, dataset, entity, skip, fetched_at,
         unnest(props_list) AS props, generate_subscripts(props_list, 1) AS entry_no
  FROM (SELECT *, regexp_extract_all(body, '(?s)<m:properties>(.*?)</m:properties>', 1) AS props_list FROM ok_pages)
),
dim_entries AS (
  SELECT entity AS dimension, page_id, fetched_at, entry_no,
    CASE WHEN entity = 'CategoryGroups' THEN nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:ID(?:\s[^>]*[^/])?>([^<]*)</d:ID>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') ELSE nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Key(?:\s[^>]*[^/])?>([^<]*)</d:Key>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') END AS member_key,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Title(?:\s[^>]*[^/])?>([^<]*)</d:Title>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS title,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Description(?:\s[^>]*[^/])?>([^<]*)</d:Description>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS description,
    CASE WHEN entity = 'CategoryGroups' THEN nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:ParentID(?:\s[^>]*[^/])?>([^<]*)</d:ParentID>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') ELSE nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:CategoryGroupID(?:\s[^>]*[^/])?>([^<]*)</d:CategoryGroupID>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') END AS group_text,
    CASE WHEN entity = 'CategoryGroups' THEN nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:DimensionKey(?:\s[^>]*[^/])?>([^<]*)</d:DimensionKey>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') WHEN entity = 'Perioden' THEN nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Status(?:\s[^>]*[^/])?>([^<]*)</d:Status>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') END AS extra,
    CASE WHEN entity = 'Perioden' THEN nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Title(?:\s[^>]*[^/])?>([^<]*)</d:Title>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') END AS year_text
  FROM entry_props
  WHERE entity IN ('CategoryGroups', 'Geslacht', 'BurgerlijkeStaat', 'Leeftijd', 'Perioden', 'RegioS')
),
members AS (
  SELECT dimension, member_key, title, description, CAST(trim(group_text) AS INTEGER) AS group_id, extra,
         CAST(trim(year_text) AS INTEGER) AS year
  FROM (SELECT *, row_number() OVER (PARTITION BY dimension, member_key
                                     ORDER BY fetched_at DESC, page_id DESC, entry_no ASC) AS rn
        FROM dim_entries WHERE member_key IS NOT NULL)
  WHERE rn = 1
),
regions AS (SELECT member_key AS regio_key, title AS regio FROM members WHERE dimension = 'RegioS'),
sexes AS (SELECT member_key AS geslacht_key, title AS geslacht FROM members WHERE dimension = 'Geslacht'),
maritals AS (SELECT member_key AS burgst_key, title AS burgerlijkestaat FROM members WHERE dimension = 'BurgerlijkeStaat'),
ages AS (SELECT TRY_CAST(trim(member_key) AS INTEGER) AS leeftijd_key, title AS leeftijd, group_id
         FROM members WHERE dimension = 'Leeftijd'),
cgroups AS (SELECT TRY_CAST(trim(member_key) AS INTEGER) AS catgroup_key, title AS catgroup
            FROM members WHERE dimension = 'CategoryGroups'),
periods AS (SELECT member_key AS datum_key, year AS jaar, extra AS status FROM members WHERE dimension = 'Perioden'),
pop_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY staged_at DESC, page_file DESC) AS rn
                 FROM population_pages)
  WHERE rn = 1
),
pop_fact AS (
  SELECT CAST(trim(id) AS BIGINT) AS id, geslacht_key, CAST(trim(leeftijd_key) AS INTEGER) AS leeftijd_key,
         burgst_key, regio_key, datum_key, CAST(trim(bevolking_1_januari) AS BIGINT) AS bevolking_1_januari,
         CAST(trim(gemiddelde_bevolking) AS DOUBLE) AS gemiddelde_bevolking
  FROM pop_latest WHERE regio_key IN (SELECT regio_key FROM regions)
),
land_chosen AS (
  SELECT page_id FROM (
    SELECT page_id, row_number() OVER (PARTITION BY dataset, skip ORDER BY fetched_at DESC, page_id ASC) AS rn
    FROM feed_pages WHERE entity = 'TypedDataSet' AND http_status = 200)
  WHERE rn = 1
),
land_stage AS (
  SELECT page_id, skip, fetched_at, entry_no,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:ID(?:\s[^>]*[^/])?>([^<]*)</d:ID>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS id,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:RegioS(?:\s[^>]*[^/])?>([^<]*)</d:RegioS>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS regio_key,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Perioden(?:\s[^>]*[^/])?>([^<]*)</d:Perioden>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS datum_key,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaleOppervlakte_1(?:\s[^>]*[^/])?>([^<]*)</d:TotaleOppervlakte_1>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS totale_oppervlakte,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalVerkeersterrein_2(?:\s[^>]*[^/])?>([^<]*)</d:TotaalVerkeersterrein_2>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS totaal_verkeersterrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Spoorterrein_3(?:\s[^>]*[^/])?>([^<]*)</d:Spoorterrein_3>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS spoorterrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Wegverkeersterrein_4(?:\s[^>]*[^/])?>([^<]*)</d:Wegverkeersterrein_4>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS wegverkeersterrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Vliegveld_5(?:\s[^>]*[^/])?>([^<]*)</d:Vliegveld_5>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS vliegveld,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalBebouwdTerrein_6(?:\s[^>]*[^/])?>([^<]*)</d:TotaalBebouwdTerrein_6>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS totaal_bebouwd_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Woonterrein_7(?:\s[^>]*[^/])?>([^<]*)</d:Woonterrein_7>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS woonterrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TerreinVoorDetailhandelEnHoreca_8(?:\s[^>]*[^/])?>([^<]*)</d:TerreinVoorDetailhandelEnHoreca_8>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS terrein_voor_detailhandel_en_horeca,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TerreinVoorOpenbareVoorzieningen_9(?:\s[^>]*[^/])?>([^<]*)</d:TerreinVoorOpenbareVoorzieningen_9>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS terrein_voor_openbare_voorzieningen,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TerreinVoorSociaalCultureleVoorz_10(?:\s[^>]*[^/])?>([^<]*)</d:TerreinVoorSociaalCultureleVoorz_10>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS terrein_voor_sociaal_culturele_voorz,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Bedrijventerrein_11(?:\s[^>]*[^/])?>([^<]*)</d:Bedrijventerrein_11>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS bedrijventerrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalSemiBebouwdTerrein_12(?:\s[^>]*[^/])?>([^<]*)</d:TotaalSemiBebouwdTerrein_12>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS totaal_semi_bebouwd_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Stortplaats_13(?:\s[^>]*[^/])?>([^<]*)</d:Stortplaats_13>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS stortplaats,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Wrakkenopslagplaats_14(?:\s[^>]*[^/])?>([^<]*)</d:Wrakkenopslagplaats_14>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS wrakkenopslagplaats,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Begraafplaats_15(?:\s[^>]*[^/])?>([^<]*)</d:Begraafplaats_15>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS begraafplaats,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Delfstofwinplaats_16(?:\s[^>]*[^/])?>([^<]*)</d:Delfstofwinplaats_16>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS delfstofwinplaats,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Bouwterrein_17(?:\s[^>]*[^/])?>([^<]*)</d:Bouwterrein_17>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS bouwterrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:SemiVerhardOverigTerrein_18(?:\s[^>]*[^/])?>([^<]*)</d:SemiVerhardOverigTerrein_18>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS semi_verhard_overig_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalRecreatieterrein_19(?:\s[^>]*[^/])?>([^<]*)</d:TotaalRecreatieterrein_19>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS totaal_recreatieterrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:ParkEnPlantsoen_20(?:\s[^>]*[^/])?>([^<]*)</d:ParkEnPlantsoen_20>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS park_en_plantsoen,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Sportterrein_21(?:\s[^>]*[^/])?>([^<]*)</d:Sportterrein_21>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS sportterrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Volkstuin_22(?:\s[^>]*[^/])?>([^<]*)</d:Volkstuin_22>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS volkstuin,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:DagrecreatiefTerrein_23(?:\s[^>]*[^/])?>([^<]*)</d:DagrecreatiefTerrein_23>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS dagrecreatief_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:VerblijfsrecreatiefTerrein_24(?:\s[^>]*[^/])?>([^<]*)</d:VerblijfsrecreatiefTerrein_24>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS verblijfsrecreatief_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalAgrarischTerrein_25(?:\s[^>]*[^/])?>([^<]*)</d:TotaalAgrarischTerrein_25>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS totaal_agrarisch_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TerreinVoorGlastuinbouw_26(?:\s[^>]*[^/])?>([^<]*)</d:TerreinVoorGlastuinbouw_26>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS terrein_voor_glastuinbouw,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:OverigAgrarischTerrein_27(?:\s[^>]*[^/])?>([^<]*)</d:OverigAgrarischTerrein_27>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS overig_agrarisch_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalBosEnOpenNatuurlijkTerrein_28(?:\s[^>]*[^/])?>([^<]*)</d:TotaalBosEnOpenNatuurlijkTerrein_28>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS totaal_bos_en_open_natuurlijk_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Bos_29(?:\s[^>]*[^/])?>([^<]*)</d:Bos_29>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS bos,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:OpenDroogNatuurlijkTerrein_30(?:\s[^>]*[^/])?>([^<]*)</d:OpenDroogNatuurlijkTerrein_30>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS open_droog_natuurlijk_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:OpenNatNatuurlijkTerrein_31(?:\s[^>]*[^/])?>([^<]*)</d:OpenNatNatuurlijkTerrein_31>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS open_nat_natuurlijk_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalBinnenwater_32(?:\s[^>]*[^/])?>([^<]*)</d:TotaalBinnenwater_32>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS totaal_binnenwater,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:IJsselmeerMarkermeer_33(?:\s[^>]*[^/])?>([^<]*)</d:IJsselmeerMarkermeer_33>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS ijsselmeer_markermeer,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:AfgeslotenZeearm_34(?:\s[^>]*[^/])?>([^<]*)</d:AfgeslotenZeearm_34>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS afgesloten_zeearm,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:RijnEnMaas_35(?:\s[^>]*[^/])?>([^<]*)</d:RijnEnMaas_35>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS rijn_en_maas,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Randmeer_36(?:\s[^>]*[^/])?>([^<]*)</d:Randmeer_36>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS randmeer,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Spaarbekken_37(?:\s[^>]*[^/])?>([^<]*)</d:Spaarbekken_37>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS spaarbekken,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:RecreatiefBinnenwater_38(?:\s[^>]*[^/])?>([^<]*)</d:RecreatiefBinnenwater_38>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS recreatief_binnenwater,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:BinnenwaterVoorDelfstofwinning_39(?:\s[^>]*[^/])?>([^<]*)</d:BinnenwaterVoorDelfstofwinning_39>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS binnenwater_voor_delfstofwinning,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:VloeiEnOfSlibveld_40(?:\s[^>]*[^/])?>([^<]*)</d:VloeiEnOfSlibveld_40>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS vloei_en_of_slibveld,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:OverigBinnenwater_41(?:\s[^>]*[^/])?>([^<]*)</d:OverigBinnenwater_41>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS overig_binnenwater,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalBuitenwater_42(?:\s[^>]*[^/])?>([^<]*)</d:TotaalBuitenwater_42>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS totaal_buitenwater,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:WaddenzeeEemsDollard_43(?:\s[^>]*[^/])?>([^<]*)</d:WaddenzeeEemsDollard_43>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS waddenzee_eems_dollard,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Oosterschelde_44(?:\s[^>]*[^/])?>([^<]*)</d:Oosterschelde_44>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS oosterschelde,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Westerschelde_45(?:\s[^>]*[^/])?>([^<]*)</d:Westerschelde_45>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS westerschelde,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Noordzee_46(?:\s[^>]*[^/])?>([^<]*)</d:Noordzee_46>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS noordzee
  FROM entry_props
  WHERE entity = 'TypedDataSet' AND page_id IN (SELECT page_id FROM land_chosen)
),
land_typed AS (
  SELECT CAST(trim(id) AS BIGINT) AS id, regio_key, datum_key,
    CAST(trim(totale_oppervlakte) AS BIGINT) AS totale_oppervlakte,
    CAST(trim(totaal_verkeersterrein) AS BIGINT) AS totaal_verkeersterrein,
    CAST(trim(spoorterrein) AS BIGINT) AS spoorterrein,
    CAST(trim(wegverkeersterrein) AS BIGINT) AS wegverkeersterrein,
    CAST(trim(vliegveld) AS BIGINT) AS vliegveld,
    CAST(trim(totaal_bebouwd_terrein) AS BIGINT) AS totaal_bebouwd_terrein,
    CAST(trim(woonterrein) AS BIGINT) AS woonterrein,
    CAST(trim(terrein_voor_detailhandel_en_horeca) AS BIGINT) AS terrein_voor_detailhandel_en_horeca,
    CAST(trim(terrein_voor_openbare_voorzieningen) AS BIGINT) AS terrein_voor_openbare_voorzieningen,
    CAST(trim(terrein_voor_sociaal_culturele_voorz) AS BIGINT) AS terrein_voor_sociaal_culturele_voorz,
    CAST(trim(bedrijventerrein) AS BIGINT) AS bedrijventerrein,
    CAST(trim(totaal_semi_bebouwd_terrein) AS BIGINT) AS totaal_semi_bebouwd_terrein,
    CAST(trim(stortplaats) AS BIGINT) AS stortplaats,
    CAST(trim(wrakkenopslagplaats) AS BIGINT) AS wrakkenopslagplaats,
    CAST(trim(begraafplaats) AS BIGINT) AS begraafplaats,
    CAST(trim(delfstofwinplaats) AS BIGINT) AS delfstofwinplaats,
    CAST(trim(bouwterrein) AS BIGINT) AS bouwterrein,
    CAST(trim(semi_verhard_overig_terrein) AS BIGINT) AS semi_verhard_overig_terrein,
    CAST(trim(totaal_recreatieterrein) AS BIGINT) AS totaal_recreatieterrein,
    CAST(trim(park_en_plantsoen) AS BIGINT) AS park_en_plantsoen,
    CAST(trim(sportterrein) AS BIGINT) AS sportterrein,
    CAST(trim(volkstuin) AS BIGINT) AS volkstuin,
    CAST(trim(dagrecreatief_terrein) AS BIGINT) AS dagrecreatief_terrein,
    CAST(trim(verblijfsrecreatief_terrein) AS BIGINT) AS verblijfsrecreatief_terrein,
    CAST(trim(totaal_agrarisch_terrein) AS BIGINT) AS totaal_agrarisch_terrein,
    CAST(trim(terrein_voor_glastuinbouw) AS BIGINT) AS terrein_voor_glastuinbouw,
    CAST(trim(overig_agrarisch_terrein) AS BIGINT) AS overig_agrarisch_terrein,
    CAST(trim(totaal_bos_en_open_natuurlijk_terrein) AS BIGINT) AS totaal_bos_en_open_natuurlijk_terrein,
    CAST(trim(bos) AS BIGINT) AS bos,
    CAST(trim(open_droog_natuurlijk_terrein) AS BIGINT) AS open_droog_natuurlijk_terrein,
    CAST(trim(open_nat_natuurlijk_terrein) AS BIGINT) AS open_nat_natuurlijk_terrein,
    CAST(trim(totaal_binnenwater) AS BIGINT) AS totaal_binnenwater,
    CAST(trim(ijsselmeer_markermeer) AS BIGINT) AS ijsselmeer_markermeer,
    CAST(trim(afgesloten_zeearm) AS BIGINT) AS afgesloten_zeearm,
    CAST(trim(rijn_en_maas) AS BIGINT) AS rijn_en_maas,
    CAST(trim(randmeer) AS BIGINT) AS randmeer,
    CAST(trim(spaarbekken) AS BIGINT) AS spaarbekken,
    CAST(trim(recreatief_binnenwater) AS BIGINT) AS recreatief_binnenwater,
    CAST(trim(binnenwater_voor_delfstofwinning) AS BIGINT) AS binnenwater_voor_delfstofwinning,
    CAST(trim(vloei_en_of_slibveld) AS BIGINT) AS vloei_en_of_slibveld,
    CAST(trim(overig_binnenwater) AS BIGINT) AS overig_binnenwater,
    CAST(trim(totaal_buitenwater) AS BIGINT) AS totaal_buitenwater,
    CAST(trim(waddenzee_eems_dollard) AS BIGINT) AS waddenzee_eems_dollard,
    CAST(trim(oosterschelde) AS BIGINT) AS oosterschelde,
    CAST(trim(westerschelde) AS BIGINT) AS westerschelde,
    CAST(trim(noordzee) AS BIGINT) AS noordzee,
    fetched_at, page_id, entry_no
  FROM land_stage WHERE regio_key IN (SELECT regio_key FROM regions)
),
land_fact AS (
  SELECT id, regio_key, datum_key, totale_oppervlakte, totaal_verkeersterrein, spoorterrein, wegverkeersterrein, vliegveld, totaal_bebouwd_terrein, woonterrein, terrein_voor_detailhandel_en_horeca, terrein_voor_openbare_voorzieningen, terrein_voor_sociaal_culturele_voorz, bedrijventerrein, totaal_semi_bebouwd_terrein, stortplaats, wrakkenopslagplaats, begraafplaats, delfstofwinplaats, bouwterrein, semi_verhard_overig_terrein, totaal_recreatieterrein, park_en_plantsoen, sportterrein, volkstuin, dagrecreatief_terrein, verblijfsrecreatief_terrein, totaal_agrarisch_terrein, terrein_voor_glastuinbouw, overig_agrarisch_terrein, totaal_bos_en_open_natuurlijk_terrein, bos, open_droog_natuurlijk_terrein, open_nat_natuurlijk_terrein, totaal_binnenwater, ijsselmeer_markermeer, afgesloten_zeearm, rijn_en_maas, randmeer, spaarbekken, recreatief_binnenwater, binnenwater_voor_delfstofwinning, vloei_en_of_slibveld, overig_binnenwater, totaal_buitenwater, waddenzee_eems_dollard, oosterschelde, westerschelde, noordzee
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, entry_no ASC) AS rn
        FROM land_typed)
  WHERE rn = 1
),
core AS (
  SELECT f.*, s.geslacht, p.jaar
  FROM pop_fact f
  JOIN maritals m ON m.burgst_key = f.burgst_key AND m.burgerlijkestaat = 'Totaal burgerlijke staat'
  JOIN ages a ON a.leeftijd_key = f.leeftijd_key
  JOIN cgroups g ON g.catgroup_key = a.group_id AND g.catgroup = 'Totaal'
  JOIN sexes s ON s.geslacht_key = f.geslacht_key
  JOIN periods p ON p.datum_key = f.datum_key
),
national_population AS (
  SELECT c.regio_key, c.datum_key, c.jaar, c.geslacht, c.bevolking_1_januari
  FROM core c JOIN regions r ON r.regio_key = c.regio_key WHERE starts_with(c.regio_key, 'NL')
),
municipal_population AS (
  SELECT c.regio_key, r.regio, c.jaar, c.bevolking_1_januari
  FROM core c JOIN regions r ON r.regio_key = c.regio_key
  WHERE starts_with(c.regio_key, 'GM') AND c.geslacht = 'Totaal mannen en vrouwen'
),
municipal_land_use AS (
  SELECT m.regio_key, m.regio, m.jaar, m.bevolking_1_januari, l.totale_oppervlakte, l.totaal_verkeersterrein, l.spoorterrein, l.wegverkeersterrein, l.vliegveld, l.totaal_bebouwd_terrein, l.woonterrein, l.terrein_voor_detailhandel_en_horeca, l.terrein_voor_openbare_voorzieningen, l.terrein_voor_sociaal_culturele_voorz, l.bedrijventerrein, l.totaal_semi_bebouwd_terrein, l.stortplaats, l.wrakkenopslagplaats, l.begraafplaats, l.delfstofwinplaats, l.bouwterrein, l.semi_verhard_overig_terrein, l.totaal_recreatieterrein, l.park_en_plantsoen, l.sportterrein, l.volkstuin, l.dagrecreatief_terrein, l.verblijfsrecreatief_terrein, l.totaal_agrarisch_terrein, l.terrein_voor_glastuinbouw, l.overig_agrarisch_terrein, l.totaal_bos_en_open_natuurlijk_terrein, l.bos, l.open_droog_natuurlijk_terrein, l.open_nat_natuurlijk_terrein, l.totaal_binnenwater, l.ijsselmeer_markermeer, l.afgesloten_zeearm, l.rijn_en_maas, l.randmeer, l.spaarbekken, l.recreatief_binnenwater, l.binnenwater_voor_delfstofwinning, l.vloei_en_of_slibveld, l.overig_binnenwater, l.totaal_buitenwater, l.waddenzee_eems_dollard, l.oosterschelde, l.westerschelde, l.noordzee
  FROM municipal_population m
  JOIN (SELECT l.*, p.jaar FROM land_fact l JOIN periods p ON p.datum_key = l.datum_key) l
    ON l.regio_key = m.regio_key AND l.jaar = m.jaar
  WHERE starts_with(l.regio_key, 'GM')
),
five_year AS (
  SELECT regio_key, regio, jaar, bevolking_1_januari, previous_moment,
         bevolking_1_januari - previous_moment AS absolute_growth,
         CASE WHEN previous_moment <> 0 THEN (bevolking_1_januari - previous_moment) / CAST(previous_moment AS DOUBLE) END
           AS percentage_growth
  FROM (SELECT *, lag(bevolking_1_januari, 5) OVER (PARTITION BY regio_key ORDER BY jaar) AS previous_moment
        FROM municipal_population)
),
filled AS (
  SELECT regio_key, regio, jaar, coalesce(bevolking_1_januari, 0) AS bevolking_1_januari, coalesce(totale_oppervlakte, 0) AS totale_oppervlakte, coalesce(totaal_verkeersterrein, 0) AS totaal_verkeersterrein, coalesce(spoorterrein, 0) AS spoorterrein, coalesce(wegverkeersterrein, 0) AS wegverkeersterrein, coalesce(vliegveld, 0) AS vliegveld, coalesce(totaal_bebouwd_terrein, 0) AS totaal_bebouwd_terrein, coalesce(woonterrein, 0) AS woonterrein, coalesce(terrein_voor_detailhandel_en_horeca, 0) AS terrein_voor_detailhandel_en_horeca, coalesce(terrein_voor_openbare_voorzieningen, 0) AS terrein_voor_openbare_voorzieningen, coalesce(terrein_voor_sociaal_culturele_voorz, 0) AS terrein_voor_sociaal_culturele_voorz, coalesce(bedrijventerrein, 0) AS bedrijventerrein, coalesce(totaal_semi_bebouwd_terrein, 0) AS totaal_semi_bebouwd_terrein, coalesce(stortplaats, 0) AS stortplaats, coalesce(wrakkenopslagplaats, 0) AS wrakkenopslagplaats, coalesce(begraafplaats, 0) AS begraafplaats, coalesce(delfstofwinplaats, 0) AS delfstofwinplaats, coalesce(bouwterrein, 0) AS bouwterrein, coalesce(semi_verhard_overig_terrein, 0) AS semi_verhard_overig_terrein, coalesce(totaal_recreatieterrein, 0) AS totaal_recreatieterrein, coalesce(park_en_plantsoen, 0) AS park_en_plantsoen, coalesce(sportterrein, 0) AS sportterrein, coalesce(volkstuin, 0) AS volkstuin, coalesce(dagrecreatief_terrein, 0) AS dagrecreatief_terrein, coalesce(verblijfsrecreatief_terrein, 0) AS verblijfsrecreatief_terrein, coalesce(totaal_agrarisch_terrein, 0) AS totaal_agrarisch_terrein, coalesce(terrein_voor_glastuinbouw, 0) AS terrein_voor_glastuinbouw, coalesce(overig_agrarisch_terrein, 0) AS overig_agrarisch_terrein, coalesce(totaal_bos_en_open_natuurlijk_terrein, 0) AS totaal_bos_en_open_natuurlijk_terrein, coalesce(bos, 0) AS bos, coalesce(open_droog_natuurlijk_terrein, 0) AS open_droog_natuurlijk_terrein, coalesce(open_nat_natuurlijk_terrein, 0) AS open_nat_natuurlijk_terrein, coalesce(totaal_binnenwater, 0) AS totaal_binnenwater, coalesce(ijsselmeer_markermeer, 0) AS ijsselmeer_markermeer, coalesce(afgesloten_zeearm, 0) AS afgesloten_zeearm, coalesce(rijn_en_maas, 0) AS rijn_en_maas, coalesce(randmeer, 0) AS randmeer, coalesce(spaarbekken, 0) AS spaarbekken, coalesce(recreatief_binnenwater, 0) AS recreatief_binnenwater, coalesce(binnenwater_voor_delfstofwinning, 0) AS binnenwater_voor_delfstofwinning, coalesce(vloei_en_of_slibveld, 0) AS vloei_en_of_slibveld, coalesce(overig_binnenwater, 0) AS overig_binnenwater, coalesce(totaal_buitenwater, 0) AS totaal_buitenwater, coalesce(waddenzee_eems_dollard, 0) AS waddenzee_eems_dollard, coalesce(oosterschelde, 0) AS oosterschelde, coalesce(westerschelde, 0) AS westerschelde, coalesce(noordzee, 0) AS noordzee
  FROM municipal_land_use WHERE regio IN (SELECT regio FROM municipal_population)
),
feature_table AS (
  SELECT regio_key, regio, jaar, bevolking_1_januari_growth, totale_oppervlakte_growth, totaal_verkeersterrein_growth, spoorterrein_growth, wegverkeersterrein_growth, vliegveld_growth, totaal_bebouwd_terrein_growth, woonterrein_growth, terrein_voor_detailhandel_en_horeca_growth, terrein_voor_openbare_voorzieningen_growth, terrein_voor_sociaal_culturele_voorz_growth, bedrijventerrein_growth, totaal_semi_bebouwd_terrein_growth, stortplaats_growth, wrakkenopslagplaats_growth, begraafplaats_growth, delfstofwinplaats_growth, bouwterrein_growth, semi_verhard_overig_terrein_growth, totaal_recreatieterrein_growth, park_en_plantsoen_growth, sportterrein_growth, volkstuin_growth, dagrecreatief_terrein_growth, verblijfsrecreatief_terrein_growth, totaal_agrarisch_terrein_growth, terrein_voor_glastuinbouw_growth, overig_agrarisch_terrein_growth, totaal_bos_en_open_natuurlijk_terrein_growth, bos_growth, open_droog_natuurlijk_terrein_growth, open_nat_natuurlijk_terrein_growth, totaal_binnenwater_growth, ijsselmeer_markermeer_growth, afgesloten_zeearm_growth, rijn_en_maas_growth, randmeer_growth, spaarbekken_growth, recreatief_binnenwater_growth, binnenwater_voor_delfstofwinning_growth, vloei_en_of_slibveld_growth, overig_binnenwater_growth, totaal_buitenwater_growth, waddenzee_eems_dollard_growth, oosterschelde_growth, westerschelde_growth, noordzee_growth
  FROM (SELECT regio_key, regio, jaar,
          CASE WHEN lag(bevolking_1_januari) OVER w IS NULL THEN NULL WHEN lag(bevolking_1_januari) OVER w = 0 THEN 0.0 ELSE (bevolking_1_januari - lag(bevolking_1_januari) OVER w) / CAST(lag(bevolking_1_januari) OVER w AS DOUBLE) END AS bevolking_1_januari_growth,
          CASE WHEN lag(totale_oppervlakte) OVER w IS NULL THEN NULL WHEN lag(totale_oppervlakte) OVER w = 0 THEN 0.0 ELSE (totale_oppervlakte - lag(totale_oppervlakte) OVER w) / CAST(lag(totale_oppervlakte) OVER w AS DOUBLE) END AS totale_oppervlakte_growth,
          CASE WHEN lag(totaal_verkeersterrein) OVER w IS NULL THEN NULL WHEN lag(totaal_verkeersterrein) OVER w = 0 THEN 0.0 ELSE (totaal_verkeersterrein - lag(totaal_verkeersterrein) OVER w) / CAST(lag(totaal_verkeersterrein) OVER w AS DOUBLE) END AS totaal_verkeersterrein_growth,
          CASE WHEN lag(spoorterrein) OVER w IS NULL THEN NULL WHEN lag(spoorterrein) OVER w = 0 THEN 0.0 ELSE (spoorterrein - lag(spoorterrein) OVER w) / CAST(lag(spoorterrein) OVER w AS DOUBLE) END AS spoorterrein_growth,
          CASE WHEN lag(wegverkeersterrein) OVER w IS NULL THEN NULL WHEN lag(wegverkeersterrein) OVER w = 0 THEN 0.0 ELSE (wegverkeersterrein - lag(wegverkeersterrein) OVER w) / CAST(lag(wegverkeersterrein) OVER w AS DOUBLE) END AS wegverkeersterrein_growth,
          CASE WHEN lag(vliegveld) OVER w IS NULL THEN NULL WHEN lag(vliegveld) OVER w = 0 THEN 0.0 ELSE (vliegveld - lag(vliegveld) OVER w) / CAST(lag(vliegveld) OVER w AS DOUBLE) END AS vliegveld_growth,
          CASE WHEN lag(totaal_bebouwd_terrein) OVER w IS NULL THEN NULL WHEN lag(totaal_bebouwd_terrein) OVER w = 0 THEN 0.0 ELSE (totaal_bebouwd_terrein - lag(totaal_bebouwd_terrein) OVER w) / CAST(lag(totaal_bebouwd_terrein) OVER w AS DOUBLE) END AS totaal_bebouwd_terrein_growth,
          CASE WHEN lag(woonterrein) OVER w IS NULL THEN NULL WHEN lag(woonterrein) OVER w = 0 THEN 0.0 ELSE (woonterrein - lag(woonterrein) OVER w) / CAST(lag(woonterrein) OVER w AS DOUBLE) END AS woonterrein_growth,
          CASE WHEN lag(terrein_voor_detailhandel_en_horeca) OVER w IS NULL THEN NULL WHEN lag(terrein_voor_detailhandel_en_horeca) OVER w = 0 THEN 0.0 ELSE (terrein_voor_detailhandel_en_horeca - lag(terrein_voor_detailhandel_en_horeca) OVER w) / CAST(lag(terrein_voor_detailhandel_en_horeca) OVER w AS DOUBLE) END AS terrein_voor_detailhandel_en_horeca_growth,
          CASE WHEN lag(terrein_voor_openbare_voorzieningen) OVER w IS NULL THEN NULL WHEN lag(terrein_voor_openbare_voorzieningen) OVER w = 0 THEN 0.0 ELSE (terrein_voor_openbare_voorzieningen - lag(terrein_voor_openbare_voorzieningen) OVER w) / CAST(lag(terrein_voor_openbare_voorzieningen) OVER w AS DOUBLE) END AS terrein_voor_openbare_voorzieningen_growth,
          CASE WHEN lag(terrein_voor_sociaal_culturele_voorz) OVER w IS NULL THEN NULL WHEN lag(terrein_voor_sociaal_culturele_voorz) OVER w = 0 THEN 0.0 ELSE (terrein_voor_sociaal_culturele_voorz - lag(terrein_voor_sociaal_culturele_voorz) OVER w) / CAST(lag(terrein_voor_sociaal_culturele_voorz) OVER w AS DOUBLE) END AS terrein_voor_sociaal_culturele_voorz_growth,
          CASE WHEN lag(bedrijventerrein) OVER w IS NULL THEN NULL WHEN lag(bedrijventerrein) OVER w = 0 THEN 0.0 ELSE (bedrijventerrein - lag(bedrijventerrein) OVER w) / CAST(lag(bedrijventerrein) OVER w AS DOUBLE) END AS bedrijventerrein_growth,
          CASE WHEN lag(totaal_semi_bebouwd_terrein) OVER w IS NULL THEN NULL WHEN lag(totaal_semi_bebouwd_terrein) OVER w = 0 THEN 0.0 ELSE (totaal_semi_bebouwd_terrein - lag(totaal_semi_bebouwd_terrein) OVER w) / CAST(lag(totaal_semi_bebouwd_terrein) OVER w AS DOUBLE) END AS totaal_semi_bebouwd_terrein_growth,
          CASE WHEN lag(stortplaats) OVER w IS NULL THEN NULL WHEN lag(stortplaats) OVER w = 0 THEN 0.0 ELSE (stortplaats - lag(stortplaats) OVER w) / CAST(lag(stortplaats) OVER w AS DOUBLE) END AS stortplaats_growth,
          CASE WHEN lag(wrakkenopslagplaats) OVER w IS NULL THEN NULL WHEN lag(wrakkenopslagplaats) OVER w = 0 THEN 0.0 ELSE (wrakkenopslagplaats - lag(wrakkenopslagplaats) OVER w) / CAST(lag(wrakkenopslagplaats) OVER w AS DOUBLE) END AS wrakkenopslagplaats_growth,
          CASE WHEN lag(begraafplaats) OVER w IS NULL THEN NULL WHEN lag(begraafplaats) OVER w = 0 THEN 0.0 ELSE (begraafplaats - lag(begraafplaats) OVER w) / CAST(lag(begraafplaats) OVER w AS DOUBLE) END AS begraafplaats_growth,
          CASE WHEN lag(delfstofwinplaats) OVER w IS NULL THEN NULL WHEN lag(delfstofwinplaats) OVER w = 0 THEN 0.0 ELSE (delfstofwinplaats - lag(delfstofwinplaats) OVER w) / CAST(lag(delfstofwinplaats) OVER w AS DOUBLE) END AS delfstofwinplaats_growth,
          CASE WHEN lag(bouwterrein) OVER w IS NULL THEN NULL WHEN lag(bouwterrein) OVER w = 0 THEN 0.0 ELSE (bouwterrein - lag(bouwterrein) OVER w) / CAST(lag(bouwterrein) OVER w AS DOUBLE) END AS bouwterrein_growth,
          CASE WHEN lag(semi_verhard_overig_terrein) OVER w IS NULL THEN NULL WHEN lag(semi_verhard_overig_terrein) OVER w = 0 THEN 0.0 ELSE (semi_verhard_overig_terrein - lag(semi_verhard_overig_terrein) OVER w) / CAST(lag(semi_verhard_overig_terrein) OVER w AS DOUBLE) END AS semi_verhard_overig_terrein_growth,
          CASE WHEN lag(totaal_recreatieterrein) OVER w IS NULL THEN NULL WHEN lag(totaal_recreatieterrein) OVER w = 0 THEN 0.0 ELSE (totaal_recreatieterrein - lag(totaal_recreatieterrein) OVER w) / CAST(lag(totaal_recreatieterrein) OVER w AS DOUBLE) END AS totaal_recreatieterrein_growth,
          CASE WHEN lag(park_en_plantsoen) OVER w IS NULL THEN NULL WHEN lag(park_en_plantsoen) OVER w = 0 THEN 0.0 ELSE (park_en_plantsoen - lag(park_en_plantsoen) OVER w) / CAST(lag(park_en_plantsoen) OVER w AS DOUBLE) END AS park_en_plantsoen_growth,
          CASE WHEN lag(sportterrein) OVER w IS NULL THEN NULL WHEN lag(sportterrein) OVER w = 0 THEN 0.0 ELSE (sportterrein - lag(sportterrein) OVER w) / CAST(lag(sportterrein) OVER w AS DOUBLE) END AS sportterrein_growth,
          CASE WHEN lag(volkstuin) OVER w IS NULL THEN NULL WHEN lag(volkstuin) OVER w = 0 THEN 0.0 ELSE (volkstuin - lag(volkstuin) OVER w) / CAST(lag(volkstuin) OVER w AS DOUBLE) END AS volkstuin_growth,
          CASE WHEN lag(dagrecreatief_terrein) OVER w IS NULL THEN NULL WHEN lag(dagrecreatief_terrein) OVER w = 0 THEN 0.0 ELSE (dagrecreatief_terrein - lag(dagrecreatief_terrein) OVER w) / CAST(lag(dagrecreatief_terrein) OVER w AS DOUBLE) END AS dagrecreatief_terrein_growth,
          CASE WHEN lag(verblijfsrecreatief_terrein) OVER w IS NULL THEN NULL WHEN lag(verblijfsrecreatief_terrein) OVER w = 0 THEN 0.0 ELSE (verblijfsrecreatief_terrein - lag(verblijfsrecreatief_terrein) OVER w) / CAST(lag(verblijfsrecreatief_terrein) OVER w AS DOUBLE) END AS verblijfsrecreatief_terrein_growth,
          CASE WHEN lag(totaal_agrarisch_terrein) OVER w IS NULL THEN NULL WHEN lag(totaal_agrarisch_terrein) OVER w = 0 THEN 0.0 ELSE (totaal_agrarisch_terrein - lag(totaal_agrarisch_terrein) OVER w) / CAST(lag(totaal_agrarisch_terrein) OVER w AS DOUBLE) END AS totaal_agrarisch_terrein_growth,
          CASE WHEN lag(terrein_voor_glastuinbouw) OVER w IS NULL THEN NULL WHEN lag(terrein_voor_glastuinbouw) OVER w = 0 THEN 0.0 ELSE (terrein_voor_glastuinbouw - lag(terrein_voor_glastuinbouw) OVER w) / CAST(lag(terrein_voor_glastuinbouw) OVER w AS DOUBLE) END AS terrein_voor_glastuinbouw_growth,
          CASE WHEN lag(overig_agrarisch_terrein) OVER w IS NULL THEN NULL WHEN lag(overig_agrarisch_terrein) OVER w = 0 THEN 0.0 ELSE (overig_agrarisch_terrein - lag(overig_agrarisch_terrein) OVER w) / CAST(lag(overig_agrarisch_terrein) OVER w AS DOUBLE) END AS overig_agrarisch_terrein_growth,
          CASE WHEN lag(totaal_bos_en_open_natuurlijk_terrein) OVER w IS NULL THEN NULL WHEN lag(totaal_bos_en_open_natuurlijk_terrein) OVER w = 0 THEN 0.0 ELSE (totaal_bos_en_open_natuurlijk_terrein - lag(totaal_bos_en_open_natuurlijk_terrein) OVER w) / CAST(lag(totaal_bos_en_open_natuurlijk_terrein) OVER w AS DOUBLE) END AS totaal_bos_en_open_natuurlijk_terrein_growth,
          CASE WHEN lag(bos) OVER w IS NULL THEN NULL WHEN lag(bos) OVER w = 0 THEN 0.0 ELSE (bos - lag(bos) OVER w) / CAST(lag(bos) OVER w AS DOUBLE) END AS bos_growth,
          CASE WHEN lag(open_droog_natuurlijk_terrein) OVER w IS NULL THEN NULL WHEN lag(open_droog_natuurlijk_terrein) OVER w = 0 THEN 0.0 ELSE (open_droog_natuurlijk_terrein - lag(open_droog_natuurlijk_terrein) OVER w) / CAST(lag(open_droog_natuurlijk_terrein) OVER w AS DOUBLE) END AS open_droog_natuurlijk_terrein_growth,
          CASE WHEN lag(open_nat_natuurlijk_terrein) OVER w IS NULL THEN NULL WHEN lag(open_nat_natuurlijk_terrein) OVER w = 0 THEN 0.0 ELSE (open_nat_natuurlijk_terrein - lag(open_nat_natuurlijk_terrein) OVER w) / CAST(lag(open_nat_natuurlijk_terrein) OVER w AS DOUBLE) END AS open_nat_natuurlijk_terrein_growth,
          CASE WHEN lag(totaal_binnenwater) OVER w IS NULL THEN NULL WHEN lag(totaal_binnenwater) OVER w = 0 THEN 0.0 ELSE (totaal_binnenwater - lag(totaal_binnenwater) OVER w) / CAST(lag(totaal_binnenwater) OVER w AS DOUBLE) END AS totaal_binnenwater_growth,
          CASE WHEN lag(ijsselmeer_markermeer) OVER w IS NULL THEN NULL WHEN lag(ijsselmeer_markermeer) OVER w = 0 THEN 0.0 ELSE (ijsselmeer_markermeer - lag(ijsselmeer_markermeer) OVER w) / CAST(lag(ijsselmeer_markermeer) OVER w AS DOUBLE) END AS ijsselmeer_markermeer_growth,
          CASE WHEN lag(afgesloten_zeearm) OVER w IS NULL THEN NULL WHEN lag(afgesloten_zeearm) OVER w = 0 THEN 0.0 ELSE (afgesloten_zeearm - lag(afgesloten_zeearm) OVER w) / CAST(lag(afgesloten_zeearm) OVER w AS DOUBLE) END AS afgesloten_zeearm_growth,
          CASE WHEN lag(rijn_en_maas) OVER w IS NULL THEN NULL WHEN lag(rijn_en_maas) OVER w = 0 THEN 0.0 ELSE (rijn_en_maas - lag(rijn_en_maas) OVER w) / CAST(lag(rijn_en_maas) OVER w AS DOUBLE) END AS rijn_en_maas_growth,
          CASE WHEN lag(randmeer) OVER w IS NULL THEN NULL WHEN lag(randmeer) OVER w = 0 THEN 0.0 ELSE (randmeer - lag(randmeer) OVER w) / CAST(lag(randmeer) OVER w AS DOUBLE) END AS randmeer_growth,
          CASE WHEN lag(spaarbekken) OVER w IS NULL THEN NULL WHEN lag(spaarbekken) OVER w = 0 THEN 0.0 ELSE (spaarbekken - lag(spaarbekken) OVER w) / CAST(lag(spaarbekken) OVER w AS DOUBLE) END AS spaarbekken_growth,
          CASE WHEN lag(recreatief_binnenwater) OVER w IS NULL THEN NULL WHEN lag(recreatief_binnenwater) OVER w = 0 THEN 0.0 ELSE (recreatief_binnenwater - lag(recreatief_binnenwater) OVER w) / CAST(lag(recreatief_binnenwater) OVER w AS DOUBLE) END AS recreatief_binnenwater_growth,
          CASE WHEN lag(binnenwater_voor_delfstofwinning) OVER w IS NULL THEN NULL WHEN lag(binnenwater_voor_delfstofwinning) OVER w = 0 THEN 0.0 ELSE (binnenwater_voor_delfstofwinning - lag(binnenwater_voor_delfstofwinning) OVER w) / CAST(lag(binnenwater_voor_delfstofwinning) OVER w AS DOUBLE) END AS binnenwater_voor_delfstofwinning_growth,
          CASE WHEN lag(vloei_en_of_slibveld) OVER w IS NULL THEN NULL WHEN lag(vloei_en_of_slibveld) OVER w = 0 THEN 0.0 ELSE (vloei_en_of_slibveld - lag(vloei_en_of_slibveld) OVER w) / CAST(lag(vloei_en_of_slibveld) OVER w AS DOUBLE) END AS vloei_en_of_slibveld_growth,
          CASE WHEN lag(overig_binnenwater) OVER w IS NULL THEN NULL WHEN lag(overig_binnenwater) OVER w = 0 THEN 0.0 ELSE (overig_binnenwater - lag(overig_binnenwater) OVER w) / CAST(lag(overig_binnenwater) OVER w AS DOUBLE) END AS overig_binnenwater_growth,
          CASE WHEN lag(totaal_buitenwater) OVER w IS NULL THEN NULL WHEN lag(totaal_buitenwater) OVER w = 0 THEN 0.0 ELSE (totaal_buitenwater - lag(totaal_buitenwater) OVER w) / CAST(lag(totaal_buitenwater) OVER w AS DOUBLE) END AS totaal_buitenwater_growth,
          CASE WHEN lag(waddenzee_eems_dollard) OVER w IS NULL THEN NULL WHEN lag(waddenzee_eems_dollard) OVER w = 0 THEN 0.0 ELSE (waddenzee_eems_dollard - lag(waddenzee_eems_dollard) OVER w) / CAST(lag(waddenzee_eems_dollard) OVER w AS DOUBLE) END AS waddenzee_eems_dollard_growth,
          CASE WHEN lag(oosterschelde) OVER w IS NULL THEN NULL WHEN lag(oosterschelde) OVER w = 0 THEN 0.0 ELSE (oosterschelde - lag(oosterschelde) OVER w) / CAST(lag(oosterschelde) OVER w AS DOUBLE) END AS oosterschelde_growth,
          CASE WHEN lag(westerschelde) OVER w IS NULL THEN NULL WHEN lag(westerschelde) OVER w = 0 THEN 0.0 ELSE (westerschelde - lag(westerschelde) OVER w) / CAST(lag(westerschelde) OVER w AS DOUBLE) END AS westerschelde_growth,
          CASE WHEN lag(noordzee) OVER w IS NULL THEN NULL WHEN lag(noordzee) OVER w = 0 THEN 0.0 ELSE (noordzee - lag(noordzee) OVER w) / CAST(lag(noordzee) OVER w AS DOUBLE) END AS noordzee_growth
        FROM filled WINDOW w AS (PARTITION BY regio_key ORDER BY jaar))
  WHERE bevolking_1_januari_growth IS NOT NULL
)
