-- feed_paged_scan: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT skip, nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:ID(?:\s[^>]*[^/])?>([^<]*)</d:ID>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "ID", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:RegioS(?:\s[^>]*[^/])?>([^<]*)</d:RegioS>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "RegioS", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Perioden(?:\s[^>]*[^/])?>([^<]*)</d:Perioden>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Perioden", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaleOppervlakte_1(?:\s[^>]*[^/])?>([^<]*)</d:TotaleOppervlakte_1>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "TotaleOppervlakte_1", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalVerkeersterrein_2(?:\s[^>]*[^/])?>([^<]*)</d:TotaalVerkeersterrein_2>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "TotaalVerkeersterrein_2", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Spoorterrein_3(?:\s[^>]*[^/])?>([^<]*)</d:Spoorterrein_3>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Spoorterrein_3", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Wegverkeersterrein_4(?:\s[^>]*[^/])?>([^<]*)</d:Wegverkeersterrein_4>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Wegverkeersterrein_4", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Vliegveld_5(?:\s[^>]*[^/])?>([^<]*)</d:Vliegveld_5>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Vliegveld_5", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalBebouwdTerrein_6(?:\s[^>]*[^/])?>([^<]*)</d:TotaalBebouwdTerrein_6>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "TotaalBebouwdTerrein_6", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Woonterrein_7(?:\s[^>]*[^/])?>([^<]*)</d:Woonterrein_7>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Woonterrein_7", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TerreinVoorDetailhandelEnHoreca_8(?:\s[^>]*[^/])?>([^<]*)</d:TerreinVoorDetailhandelEnHoreca_8>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "TerreinVoorDetailhandelEnHoreca_8", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TerreinVoorOpenbareVoorzieningen_9(?:\s[^>]*[^/])?>([^<]*)</d:TerreinVoorOpenbareVoorzieningen_9>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "TerreinVoorOpenbareVoorzieningen_9", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TerreinVoorSociaalCultureleVoorz_10(?:\s[^>]*[^/])?>([^<]*)</d:TerreinVoorSociaalCultureleVoorz_10>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "TerreinVoorSociaalCultureleVoorz_10", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Bedrijventerrein_11(?:\s[^>]*[^/])?>([^<]*)</d:Bedrijventerrein_11>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Bedrijventerrein_11", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalSemiBebouwdTerrein_12(?:\s[^>]*[^/])?>([^<]*)</d:TotaalSemiBebouwdTerrein_12>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "TotaalSemiBebouwdTerrein_12", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Stortplaats_13(?:\s[^>]*[^/])?>([^<]*)</d:Stortplaats_13>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Stortplaats_13", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Wrakkenopslagplaats_14(?:\s[^>]*[^/])?>([^<]*)</d:Wrakkenopslagplaats_14>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Wrakkenopslagplaats_14", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Begraafplaats_15(?:\s[^>]*[^/])?>([^<]*)</d:Begraafplaats_15>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Begraafplaats_15", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Delfstofwinplaats_16(?:\s[^>]*[^/])?>([^<]*)</d:Delfstofwinplaats_16>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Delfstofwinplaats_16", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Bouwterrein_17(?:\s[^>]*[^/])?>([^<]*)</d:Bouwterrein_17>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Bouwterrein_17", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:SemiVerhardOverigTerrein_18(?:\s[^>]*[^/])?>([^<]*)</d:SemiVerhardOverigTerrein_18>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "SemiVerhardOverigTerrein_18", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalRecreatieterrein_19(?:\s[^>]*[^/])?>([^<]*)</d:TotaalRecreatieterrein_19>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "TotaalRecreatieterrein_19", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:ParkEnPlantsoen_20(?:\s[^>]*[^/])?>([^<]*)</d:ParkEnPlantsoen_20>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "ParkEnPlantsoen_20", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Sportterrein_21(?:\s[^>]*[^/])?>([^<]*)</d:Sportterrein_21>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Sportterrein_21", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Volkstuin_22(?:\s[^>]*[^/])?>([^<]*)</d:Volkstuin_22>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Volkstuin_22", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:DagrecreatiefTerrein_23(?:\s[^>]*[^/])?>([^<]*)</d:DagrecreatiefTerrein_23>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "DagrecreatiefTerrein_23", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:VerblijfsrecreatiefTerrein_24(?:\s[^>]*[^/])?>([^<]*)</d:VerblijfsrecreatiefTerrein_24>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "VerblijfsrecreatiefTerrein_24", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalAgrarischTerrein_25(?:\s[^>]*[^/])?>([^<]*)</d:TotaalAgrarischTerrein_25>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "TotaalAgrarischTerrein_25", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TerreinVoorGlastuinbouw_26(?:\s[^>]*[^/])?>([^<]*)</d:TerreinVoorGlastuinbouw_26>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "TerreinVoorGlastuinbouw_26", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:OverigAgrarischTerrein_27(?:\s[^>]*[^/])?>([^<]*)</d:OverigAgrarischTerrein_27>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "OverigAgrarischTerrein_27", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalBosEnOpenNatuurlijkTerrein_28(?:\s[^>]*[^/])?>([^<]*)</d:TotaalBosEnOpenNatuurlijkTerrein_28>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "TotaalBosEnOpenNatuurlijkTerrein_28", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Bos_29(?:\s[^>]*[^/])?>([^<]*)</d:Bos_29>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Bos_29", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:OpenDroogNatuurlijkTerrein_30(?:\s[^>]*[^/])?>([^<]*)</d:OpenDroogNatuurlijkTerrein_30>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "OpenDroogNatuurlijkTerrein_30", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:OpenNatNatuurlijkTerrein_31(?:\s[^>]*[^/])?>([^<]*)</d:OpenNatNatuurlijkTerrein_31>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "OpenNatNatuurlijkTerrein_31", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalBinnenwater_32(?:\s[^>]*[^/])?>([^<]*)</d:TotaalBinnenwater_32>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "TotaalBinnenwater_32", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:IJsselmeerMarkermeer_33(?:\s[^>]*[^/])?>([^<]*)</d:IJsselmeerMarkermeer_33>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "IJsselmeerMarkermeer_33", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:AfgeslotenZeearm_34(?:\s[^>]*[^/])?>([^<]*)</d:AfgeslotenZeearm_34>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "AfgeslotenZeearm_34", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:RijnEnMaas_35(?:\s[^>]*[^/])?>([^<]*)</d:RijnEnMaas_35>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "RijnEnMaas_35", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Randmeer_36(?:\s[^>]*[^/])?>([^<]*)</d:Randmeer_36>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Randmeer_36", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Spaarbekken_37(?:\s[^>]*[^/])?>([^<]*)</d:Spaarbekken_37>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Spaarbekken_37", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:RecreatiefBinnenwater_38(?:\s[^>]*[^/])?>([^<]*)</d:RecreatiefBinnenwater_38>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "RecreatiefBinnenwater_38", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:BinnenwaterVoorDelfstofwinning_39(?:\s[^>]*[^/])?>([^<]*)</d:BinnenwaterVoorDelfstofwinning_39>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "BinnenwaterVoorDelfstofwinning_39", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:VloeiEnOfSlibveld_40(?:\s[^>]*[^/])?>([^<]*)</d:VloeiEnOfSlibveld_40>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "VloeiEnOfSlibveld_40", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:OverigBinnenwater_41(?:\s[^>]*[^/])?>([^<]*)</d:OverigBinnenwater_41>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "OverigBinnenwater_41", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalBuitenwater_42(?:\s[^>]*[^/])?>([^<]*)</d:TotaalBuitenwater_42>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "TotaalBuitenwater_42", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:WaddenzeeEemsDollard_43(?:\s[^>]*[^/])?>([^<]*)</d:WaddenzeeEemsDollard_43>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "WaddenzeeEemsDollard_43", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Oosterschelde_44(?:\s[^>]*[^/])?>([^<]*)</d:Oosterschelde_44>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Oosterschelde_44", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Westerschelde_45(?:\s[^>]*[^/])?>([^<]*)</d:Westerschelde_45>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Westerschelde_45", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Noordzee_46(?:\s[^>]*[^/])?>([^<]*)</d:Noordzee_46>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Noordzee_46"
FROM entry_props WHERE entity = 'TypedDataSet' AND page_id IN (SELECT page_id FROM land_chosen)
